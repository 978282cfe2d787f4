WITH strip AS (
  SELECT 'movies' AS source, line_id, line, string_split(line, '^') AS f, 10 AS width FROM movie_lines
  UNION ALL SELECT 'ratings', line_id, line, string_split(line, ','), 4 FROM rating_lines
  UNION ALL SELECT 'tags', line_id, line, string_split(line, ','), 4 FROM tag_lines
), fields AS (
  SELECT source, line_id, line, len(f) AS n, width,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f1,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f2,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f3,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS f4
  FROM strip
), judged AS (
  SELECT source, line_id, line,
    CASE
      WHEN n < width THEN 'fewer than ' || width || ' fields'
      WHEN source = 'movies' AND NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL)
        THEN 'mid is not a valid long'
      WHEN source = 'movies' THEN NULL
      WHEN NOT (regexp_full_match(f1, '[+-]?[0-9]+') AND TRY_CAST(f1 AS BIGINT) IS NOT NULL)
        THEN 'uid is not a valid long'
      WHEN NOT (regexp_full_match(f2, '[+-]?[0-9]+') AND TRY_CAST(f2 AS BIGINT) IS NOT NULL)
        THEN 'mid is not a valid long'
      WHEN source = 'ratings'
           AND NOT (regexp_full_match(f3, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
                    OR f3 IN ('NaN', 'Infinity', '-Infinity'))
        THEN 'score is not a valid double'
      WHEN NOT (regexp_full_match(f4, '[+-]?[0-9]+') AND TRY_CAST(f4 AS INTEGER) IS NOT NULL)
        THEN 'timestamp is not a valid int'
    END AS reason
  FROM fields
)
SELECT source, line_id, line, reason FROM judged WHERE reason IS NOT NULL
