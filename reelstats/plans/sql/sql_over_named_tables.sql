SELECT CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth,
       count(mid) AS ratings
FROM ratings GROUP BY yearmonth
