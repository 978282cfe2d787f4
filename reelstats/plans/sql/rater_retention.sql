WITH active AS (
  SELECT DISTINCT uid, CAST(date_trunc('month', make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS DATE) AS month
  FROM ratings
), first AS (
  SELECT uid, min(month) AS cohort FROM active GROUP BY uid
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM first GROUP BY cohort
)
SELECT CAST(year(cohort) * 100 + month(cohort) AS INTEGER) AS cohort,
       CAST(datediff('month', cohort, a.month) AS INTEGER) AS months_since,
       count(*) AS users, any_value(cohort_size) AS cohort_size
FROM active a JOIN first USING (uid) JOIN sizes USING (cohort)
GROUP BY cohort, a.month
