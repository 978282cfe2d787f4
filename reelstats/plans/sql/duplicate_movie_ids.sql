SELECT r.mid, r.rows, v.versions
FROM (SELECT mid, count(*) AS rows FROM movies GROUP BY mid HAVING count(*) >= 2) r
JOIN (SELECT mid, count(*) AS versions FROM (SELECT DISTINCT * FROM movies) GROUP BY mid) v ON v.mid = r.mid
