SELECT genres, CAST(rank AS INTEGER) AS rank, mid, avg AS score FROM (
  SELECT g.genre AS genres, m.mid, a.avg,
         row_number() OVER (PARTITION BY g.genre ORDER BY a.avg DESC NULLS LAST, m.mid) AS rank
  FROM movies m
  JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
  JOIN genre_list g ON contains(lower(m.genres), lower(g.genre))
) WHERE rank <= 10
