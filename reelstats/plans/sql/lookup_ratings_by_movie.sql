SELECT * FROM ratings WHERE mid IN (1, 2, 3)
