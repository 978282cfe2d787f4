WITH split AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM rating_lines
), stripped AS (
  SELECT line_id, len(f) AS n,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS uid,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mid,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS score,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS ts
  FROM split
)
SELECT line_id, CAST(uid AS BIGINT) AS uid, CAST(mid AS BIGINT) AS mid,
       CAST(score AS DOUBLE) AS score, CAST(ts AS INTEGER) AS "timestamp"
FROM stripped
WHERE n >= 4
  AND regexp_full_match(uid, '[+-]?[0-9]+') AND TRY_CAST(uid AS BIGINT) IS NOT NULL
  AND regexp_full_match(mid, '[+-]?[0-9]+') AND TRY_CAST(mid AS BIGINT) IS NOT NULL
  AND (regexp_full_match(score, '[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?')
       OR score IN ('NaN', 'Infinity', '-Infinity'))
  AND regexp_full_match(ts, '[+-]?[0-9]+') AND TRY_CAST(ts AS INTEGER) IS NOT NULL
