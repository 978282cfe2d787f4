WITH best AS (
  SELECT mid, name, descri FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
               issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
               genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
), merged AS (
  SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags FROM tags GROUP BY mid
)
SELECT b.mid, b.name FROM best b LEFT JOIN merged t ON t.mid = b.mid
WHERE coalesce(contains(lower(b.name), 'the'), false)
   OR coalesce(contains(lower(b.descri), 'the'), false)
   OR coalesce(contains(lower(t.tags), 'the'), false)
