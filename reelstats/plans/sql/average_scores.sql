SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid
