SELECT mid, avg(score) AS avg, count(*) AS raters FROM (
  SELECT *, row_number() OVER (PARTITION BY uid, mid ORDER BY "timestamp" DESC, score DESC NULLS LAST) AS pick
  FROM ratings
) WHERE pick = 1
GROUP BY mid
