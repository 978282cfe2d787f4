SELECT m.mid, m.name, m.descri, m.timelong, m.issue, m.shoot, m.language, m.genres, m.actors, m.directors, a.avg
FROM movies m
JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
