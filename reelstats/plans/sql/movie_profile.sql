WITH best AS (
  SELECT mid, name, genres FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
               issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
               genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
)
SELECT b.mid, b.name, b.genres, coalesce(s.count, 0) AS count, s.avg, t.tags
FROM best b
LEFT JOIN (SELECT mid, count(*) AS count, avg(score) AS avg FROM ratings GROUP BY mid) s ON s.mid = b.mid
LEFT JOIN (SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags
           FROM tags GROUP BY mid) t ON t.mid = b.mid
