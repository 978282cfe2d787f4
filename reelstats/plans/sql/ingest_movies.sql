WITH split AS (
  SELECT line_id, string_split(line, '^') AS f FROM movie_lines
), stripped AS (
  SELECT line_id, len(f) AS n,
         regexp_replace(f[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS mid,
         regexp_replace(f[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS name,
         regexp_replace(f[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS descri,
         regexp_replace(f[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS timelong,
         regexp_replace(f[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS issue,
         regexp_replace(f[6], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS shoot,
         regexp_replace(f[7], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS language,
         regexp_replace(f[8], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS genres,
         regexp_replace(f[9], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS actors,
         regexp_replace(f[10], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS directors
  FROM split
)
SELECT line_id, CAST(mid AS BIGINT) AS mid, name, descri, timelong, issue, shoot, language, genres, actors, directors
FROM stripped
WHERE n >= 10 AND regexp_full_match(mid, '[+-]?[0-9]+') AND TRY_CAST(mid AS BIGINT) IS NOT NULL
