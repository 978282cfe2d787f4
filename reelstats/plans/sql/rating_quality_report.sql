SELECT 'rows' AS issue, count(*) AS rows FROM ratings
UNION ALL SELECT 'null_score', count(*) FILTER (WHERE score IS NULL) FROM ratings
UNION ALL SELECT 'nan_score', count(*) FILTER (WHERE isnan(score)) FROM ratings
UNION ALL SELECT 'odd_score', count(*) FILTER (
    WHERE score IS NOT NULL AND NOT isnan(score)
      AND score NOT IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)) FROM ratings
UNION ALL SELECT 'unknown_movie', count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.mid = r.mid)
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings))
UNION ALL SELECT 'repeated_rating', (SELECT count(*) FROM ratings) - (SELECT count(*) FROM (SELECT DISTINCT uid, mid FROM ratings))
