SELECT uid, mid, score, "timestamp" FROM ratings
