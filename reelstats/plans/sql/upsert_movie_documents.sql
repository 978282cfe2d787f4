WITH best AS (
  SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
               issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
               genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
), newest AS (
  SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors FROM (
    SELECT *, row_number() OVER (PARTITION BY mid ORDER BY update_id DESC) AS pick FROM movie_updates
  ) WHERE pick = 1
), merged AS (
  SELECT mid, coalesce(string_agg(DISTINCT tag, '|' ORDER BY tag), '') AS tags FROM tags GROUP BY mid
), docs AS (
  SELECT * FROM best WHERE mid NOT IN (SELECT mid FROM newest)
  UNION ALL SELECT * FROM newest
)
SELECT d.*, t.tags FROM docs d LEFT JOIN merged t ON t.mid = d.mid
