SELECT m.mid, m.name, m.descri, m.timelong, m.issue, m.shoot, m.language, m.genres, m.actors, m.directors, t.tags
FROM movies m
LEFT JOIN (SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags
           FROM tags GROUP BY mid) t ON t.mid = m.mid
