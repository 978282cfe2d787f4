SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags
FROM tags GROUP BY mid
