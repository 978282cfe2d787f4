WITH best AS (
  SELECT mid, genres FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
               issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
               genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
)
SELECT g.genre, count(r.mid) AS ratings, avg(CASE WHEN NOT isnan(r.score) THEN r.score END) AS avg
FROM genre_list g
LEFT JOIN best b ON contains(lower(b.genres), lower(g.genre))
LEFT JOIN ratings r ON r.mid = b.mid
GROUP BY g.genre
