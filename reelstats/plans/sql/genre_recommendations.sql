SELECT genres, list({'mid': mid, 'score': avg} ORDER BY rank) AS recs FROM (
  SELECT g.genres, m.mid, a.avg,
         row_number() OVER (PARTITION BY g.genres ORDER BY a.avg DESC NULLS LAST, m.mid) AS rank
  FROM movies m
  JOIN (SELECT mid, avg(score) AS avg FROM ratings GROUP BY mid) a ON a.mid = m.mid
  JOIN (VALUES ('Action'), ('Adventure')) g(genres) ON contains(lower(m.genres), lower(g.genres))
) WHERE rank <= 10
GROUP BY genres
