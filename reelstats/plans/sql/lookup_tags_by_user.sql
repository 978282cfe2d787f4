SELECT * FROM tags WHERE uid IN (5000001, 5000002)
