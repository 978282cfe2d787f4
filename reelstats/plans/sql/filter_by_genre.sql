SELECT * FROM movies WHERE contains(lower(genres), lower('Action'))
