WITH newest AS (
  SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY update_id DESC) AS pick FROM movie_updates
  ) WHERE pick = 1
)
SELECT * FROM movies WHERE mid NOT IN (SELECT mid FROM newest)
UNION ALL
SELECT * FROM newest
