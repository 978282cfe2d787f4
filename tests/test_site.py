"""Deliveries to and erasures from a stored site, also when they stop part way."""

import pytest

from reelstats import schemas, workspace
from reelstats.operators.catalog import movie_documents
from reelstats.plans import site
from reelstats.plans.site import RATINGS_BY_USER

TEXTS = [None] * (len(schemas.TEXT_FIELDS) - 1)
OUTPUTS = (
    schemas.RATINGS, RATINGS_BY_USER, schemas.TAGS, schemas.MOVIES, schemas.REJECTS,
    schemas.RATE_MORE_MOVIES, schemas.RATE_MORE_RECENTLY_MOVIES, schemas.AVERAGE_MOVIES, schemas.GENRES_TOP_MOVIES,
)


def frames(spark):
    """Made-up tables: two movies, one of them listed twice, and three users."""
    movies = [(1, "One", *TEXTS), (1, "One b", *TEXTS), (2, "Two", *TEXTS)]
    ratings = [(7, 1, 4.0, 10), (7, 1, 4.0, 10), (8, 1, 2.0, 20), (9, 5, float("nan"), 30), (7, 2, 1.0, 40)]
    tags = [(7, 1, "noir", 10), (8, 1, "Noir", 10), (7, 6, None, 10)]
    return [spark.createDataFrame(rows, schema) for rows, schema in
            ((movies, schemas.MOVIE), (ratings, schemas.RATING), (tags, schemas.TAG))]


def delivery(spark, score="3.5"):
    """Made-up delivery lines, one bad line in each file."""
    line = "^" * 9
    movies = [(1, f"2^Two new{line[1:]}"), (2, f"2^Two newest{line[1:]}"), (3, f"3^Three{line[1:]}"), (4, "no movie")]
    ratings = [(1, f"8,2,{score},50"), (2, f"8,2,{score},50"), (3, "8,2,good,50")]
    tags = [(1, "8,3,new,60"), (2, "7,,x,60")]
    return [spark.createDataFrame(rows, schemas.LINE) for rows in (movies, ratings, tags)]


def stored_rows(spark, location):
    """Every row of every data file below the site, whether or not a table still uses it."""
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return {name: reader.parquet(f"{location}/{name}") for name in (schemas.RATINGS, RATINGS_BY_USER, schemas.TAGS)}


def test_folders_of_other_runs_are_reported_not_removed(spark, scratch, monkeypatch):
    site.build_site(*frames(spark), scratch)
    monkeypatch.setattr(workspace, "_made", set())
    left = site.erase_users(spark, scratch, [8])
    assert any(folder.startswith(f"{scratch}/{schemas.RATINGS}/data-") for folder in left)
    assert stored_rows(spark, scratch)[schemas.RATINGS].where("uid = 8").count() == 1
