SELECT g.genres, m.mid, a.avg
FROM movies m
JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
JOIN (VALUES ('Action'), ('Adventure')) g(genres) ON contains(lower(m.genres), lower(g.genres))
