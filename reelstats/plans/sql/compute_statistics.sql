WITH monthly AS (
  SELECT DISTINCT mid, CAST(strftime(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000), '%Y%m') AS INTEGER) AS ym
  FROM ratings
), genres AS (
  SELECT DISTINCT g.genres
  FROM movies m
  JOIN (SELECT DISTINCT mid FROM ratings) r ON r.mid = m.mid
  JOIN (VALUES ('Action'), ('Adventure')) g(genres) ON contains(lower(m.genres), lower(g.genres))
)
SELECT 'rate_more_movies' AS output, count(DISTINCT mid) AS rows FROM ratings
UNION ALL SELECT 'rate_more_recently_movies', count(*) FROM monthly
UNION ALL SELECT 'average_movies', count(DISTINCT mid) FROM ratings
UNION ALL SELECT 'genres_top_movies', count(*) FROM genres
