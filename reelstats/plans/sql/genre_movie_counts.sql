SELECT g.genre,
       count(m.mid) AS movies,
       count(m.mid) FILTER (WHERE m.mid IN (SELECT mid FROM ratings)) AS rated_movies
FROM genre_list g
LEFT JOIN movies m ON contains(lower(m.genres), lower(g.genre))
GROUP BY g.genre
