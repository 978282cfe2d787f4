SELECT * FROM tags t WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = t.mid)
