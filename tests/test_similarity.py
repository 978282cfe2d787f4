"""Genre neighbours in many blocks against the similarities of all pairs."""

import random

from pyspark.sql import functions as F

from reelstats.operators import similarity
from reelstats.schemas import TEXT_FIELDS

GENRES = ["Action", "Comedy", "Drama", "Horror", "War", "Western", "Crime"]


def test_neighbours_in_blocks_match_all_pairs(spark):
    pick = random.Random(3)
    genres = {mid: pick.sample(GENRES, pick.randrange(5)) for mid in pick.sample(range(1000), 150)}
    rows = [(mid, "|".join(listed)) for mid, listed in genres.items()]
    movies = spark.createDataFrame(rows, "mid long, genres string")
    movies = movies.select("mid", "genres", *[F.lit("").alias(name) for name in TEXT_FIELDS if name != "genres"])
    want = set()
    for mid, own in genres.items():
        near = [(-len({*own} & {*listed}) / len({*own, *listed}), other) for other, listed in genres.items()
                if other != mid and {*own} & {*listed}]
        want |= {(mid, rank, other, -value) for rank, (value, other) in enumerate(sorted(near)[:4], 1)}
    got = similarity.genre_similar_movies(movies, k=4, block=10).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
