SELECT uid, count(*) AS ratings, count(DISTINCT mid) AS movies,
       min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM ratings GROUP BY uid
