WITH best AS (
  SELECT * FROM movies QUALIFY row_number() OVER (
    PARTITION BY mid
    ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
             issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
             genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) = 1
), listed AS (
  SELECT mid, 'actor' AS role, unnest(string_split(actors, '|')) AS name FROM best
  UNION ALL SELECT mid, 'director', unnest(string_split(directors, '|')) FROM best
), people AS (
  SELECT DISTINCT mid, role, regexp_replace(name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS person FROM listed
), counts AS (
  SELECT mid, count(*) AS n FROM ratings GROUP BY mid
), scored AS (
  SELECT role, person, avg(score) AS avg FROM people JOIN ratings USING (mid) WHERE isfinite(score) GROUP BY role, person
), ranked AS (
  SELECT role, person, mid, coalesce(n, 0) AS n,
         row_number() OVER (PARTITION BY role, person ORDER BY coalesce(n, 0) DESC, mid) AS place
  FROM people LEFT JOIN counts USING (mid) WHERE person <> ''
)
SELECT role, person, count(*) AS movies, CAST(sum(n) AS BIGINT) AS ratings, any_value(avg) AS avg, min(mid) FILTER (place = 1) AS top_mid
FROM ranked LEFT JOIN scored USING (role, person) GROUP BY role, person
