SELECT yearmonth, CAST(rank AS INTEGER) AS rank, tag, uses, users FROM (
  SELECT yearmonth, tag, uses, users,
         row_number() OVER (PARTITION BY yearmonth ORDER BY uses DESC, tag) AS rank
  FROM (SELECT CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS yearmonth,
               lower(trim(tag, chr(9) || chr(10) || chr(13) || ' ')) AS tag, count(*) AS uses, count(DISTINCT uid) AS users
        FROM tags WHERE tag IS NOT NULL AND trim(tag, chr(9) || chr(10) || chr(13) || ' ') <> ''
        GROUP BY 1, 2)
) WHERE rank <= 10
