SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors FROM (
  SELECT *, row_number() OVER (
    PARTITION BY mid
    ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
             issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
             genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
  FROM movies
) WHERE pick = 1
