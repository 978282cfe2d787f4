SELECT CAST(rank AS INTEGER) AS rank, mid, count FROM (
  SELECT mid, count, row_number() OVER (ORDER BY count DESC, mid) AS rank
  FROM (SELECT mid, count(*) AS count FROM ratings GROUP BY mid)
) WHERE rank <= 10
