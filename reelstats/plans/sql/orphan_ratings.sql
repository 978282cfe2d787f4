SELECT * FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = r.mid)
