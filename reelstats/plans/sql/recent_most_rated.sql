WITH monthly AS (
  SELECT mid, CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth
  FROM ratings
), counts AS (
  SELECT yearmonth, mid, count(*) AS count FROM monthly
  WHERE yearmonth = (SELECT max(yearmonth) FROM monthly)
  GROUP BY yearmonth, mid
)
SELECT yearmonth, CAST(rank AS INTEGER) AS rank, mid, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, mid) AS rank FROM counts
) WHERE rank <= 10
