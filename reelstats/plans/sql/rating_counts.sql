SELECT mid, count(*) AS count FROM ratings GROUP BY mid
