SELECT mid,
       CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth,
       count(*) AS ratings, avg(score) AS avg
FROM ratings
GROUP BY 1, 2
