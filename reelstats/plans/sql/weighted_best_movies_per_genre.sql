WITH usable AS (
  SELECT mid, score FROM ratings WHERE isfinite(score)
), scores AS (
  SELECT mid, round((count(*) * avg(score) + 100 * (SELECT avg(score) FROM usable)) / (count(*) + 100), 6) AS score
  FROM usable GROUP BY mid
), matched AS (
  SELECT DISTINCT g.genre AS genres, m.mid FROM movies m JOIN genre_list g ON contains(lower(m.genres), lower(g.genre))
)
SELECT genres, CAST(rank AS INTEGER) AS rank, mid, score FROM (
  SELECT genres, mid, score, row_number() OVER (PARTITION BY genres ORDER BY score DESC, mid) AS rank
  FROM matched JOIN scores USING (mid)
) WHERE rank <= 10
