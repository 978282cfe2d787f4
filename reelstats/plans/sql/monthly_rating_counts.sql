SELECT mid, count(*) AS count,
       CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth
FROM ratings
GROUP BY mid, yearmonth
