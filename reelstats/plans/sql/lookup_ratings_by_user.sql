SELECT * FROM ratings WHERE uid IN (5000007, 5000001)
