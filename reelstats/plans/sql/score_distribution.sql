SELECT mid, score, count(*) AS count FROM ratings GROUP BY mid, score
