SELECT yearmonth, CAST(rank AS INTEGER) AS rank, mid, count FROM (
  SELECT yearmonth, mid, count,
         row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS rank
  FROM (SELECT mid, count(*) AS count,
               CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth
        FROM ratings GROUP BY mid, yearmonth)
) WHERE rank <= 10
