WITH best AS (
  SELECT mid, name, descri FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
), texts AS (
  SELECT mid, name AS text FROM best
  UNION ALL SELECT mid, descri FROM best
  UNION ALL SELECT b.mid, t.tag FROM best b JOIN (SELECT DISTINCT mid, tag FROM tags) t ON t.mid = b.mid
), words AS (
  SELECT mid, unnest(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+')) AS term FROM texts
), counts AS (
  SELECT term, mid, count(*) AS count FROM words GROUP BY term, mid
)
SELECT term, mid, count,
       count * ln((SELECT count(*) FROM best) / count(*) OVER (PARTITION BY term)) AS weight
FROM counts
