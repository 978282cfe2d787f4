WITH lines AS (
  SELECT 'movies' AS source, line_id, string_split(line, '^') AS f, 10 AS width FROM movie_lines
  UNION ALL SELECT 'ratings', line_id, string_split(line, ','), 4 FROM rating_lines
  UNION ALL SELECT 'tags', line_id, string_split(line, ','), 4 FROM tag_lines
), fields AS (
  SELECT source, line_id, len(f) AS n, width,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM lines
), judged AS (
  SELECT source, line_id, f1,
    CASE
      WHEN n < width THEN false
      WHEN source = 'movies' THEN regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
      ELSE regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL
       AND regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL
       AND (source = 'tags'
            OR regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
            OR f3 IN ('NaN', 'Infinity', '-Infinity'))
       AND regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS INTEGER) IS NOT NULL
    END AS good
  FROM fields
)
SELECT source AS output, count(*) AS rows FROM judged WHERE good GROUP BY source
UNION ALL SELECT 'documents', count(DISTINCT CAST(f1 AS BIGINT)) FROM judged WHERE good AND source = 'movies'
UNION ALL SELECT 'rejects', count(*) FROM judged WHERE NOT good
