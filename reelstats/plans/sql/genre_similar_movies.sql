WITH best AS (
  SELECT mid, genres FROM (
    SELECT *, row_number() OVER (
      PARTITION BY mid
      ORDER BY name DESC NULLS LAST, descri DESC NULLS LAST, timelong DESC NULLS LAST,
               issue DESC NULLS LAST, shoot DESC NULLS LAST, language DESC NULLS LAST,
               genres DESC NULLS LAST, actors DESC NULLS LAST, directors DESC NULLS LAST) AS pick
    FROM movies
  ) WHERE pick = 1
), items AS (
  SELECT DISTINCT mid, lower(trim(unnest(string_split(genres, '|')), ' ')) AS g FROM best
), clean AS (
  SELECT * FROM items WHERE g <> '' AND g <> '(no genres listed)'
), sizes AS (
  SELECT mid, count(*) AS n FROM clean GROUP BY mid
), shared AS (
  SELECT a.mid, b.mid AS other_mid, count(*) AS s
  FROM clean a JOIN clean b ON a.g = b.g AND a.mid <> b.mid
  GROUP BY a.mid, b.mid
), scored AS (
  SELECT sh.mid, sh.other_mid, sh.s / (sa.n + sb.n - sh.s) AS similarity
  FROM shared sh JOIN sizes sa ON sa.mid = sh.mid JOIN sizes sb ON sb.mid = sh.other_mid
)
SELECT mid, CAST(rank AS INTEGER) AS rank, other_mid, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY mid ORDER BY similarity DESC, other_mid) AS rank FROM scored
) WHERE rank <= 10
