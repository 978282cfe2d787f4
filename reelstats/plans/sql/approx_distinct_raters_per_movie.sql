SELECT mid, CAST(count(DISTINCT uid) AS DOUBLE) AS raters_estimate FROM ratings GROUP BY mid
