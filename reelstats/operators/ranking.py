"""Genre matching, per-genre top-k rankings and nested recommendation lists."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import contains_ignore_case
from reelstats.operators.catalog import distinct_movies
from reelstats.operators.skew import split_hot_join
from reelstats.operators.stats import average_scores, movie_month_totals
from reelstats.schemas import DEFAULT_GENRES

# A genre table up to this many rows is broadcast to every task and matched
# with a nested-loop substring test; a larger one is matched by an equi-join
# on the substrings of each movie's genres text instead.
GENRE_BROADCAST_LIMIT = 10_000


def unique_genres(genres: Iterable[str]) -> list[str]:
    """The genre list with exact repeats dropped, first spelling and order kept."""
    return list(dict.fromkeys(genres))


def match_genre_list(rows: DataFrame, genres: Iterable[str]) -> DataFrame:
    """Pair each row with every listed genre its ``genres`` text contains, ignoring case.

    The list is a literal array filtered per row and exploded: a ``Generate``
    node, with no join and no shuffle.  Adds column ``genre`` spelled as listed.
    """
    listed = F.array(*[F.lit(g) for g in unique_genres(genres)])
    text = F.lower(F.col("genres"))
    matched = F.filter(listed, lambda g: text.contains(F.lower(g)))
    return rows.select(F.explode(matched).alias("genre"), *rows.columns)


def _substring_needles(max_len: int) -> F.Column:
    """Distinct lower-cased substrings of ``genres`` up to ``max_len`` characters, plus ''."""
    return F.expr(
        f"""
        array_distinct(concat(array(''), flatten(transform(
            sequence(1, least(greatest(length(genres), 1), {max(max_len, 1)})),
            l -> IF(length(genres) >= l,
                    transform(sequence(1, length(genres) - l + 1),
                              i -> substring(lower(genres), i, l)),
                    array())))))
        """
    )


def match_genre_table(rows: DataFrame, genre_table: DataFrame, column: str = "genre") -> DataFrame:
    """Pair each row with every genre of ``genre_table`` its ``genres`` text contains.

    The table's size is checked first.  Up to ``GENRE_BROADCAST_LIMIT`` genres
    it is broadcast and matched by a nested-loop substring test; beyond that
    each row's distinct substrings are exploded and equi-joined with the
    lower-cased genres, which is exact and shuffles instead of broadcasting.
    """
    genres = genre_table.select(F.col(column).alias("genre")).where(F.col("genre").isNotNull())
    if genres.count() <= GENRE_BROADCAST_LIMIT:
        matched = rows.join(F.broadcast(genres), contains_ignore_case(rows["genres"], genres["genre"]))
        return matched.select("genre", *rows.columns)
    max_len = genres.agg(F.max(F.length("genre"))).first()[0] or 0
    needles = genres.withColumn("_needle", F.lower("genre"))
    exploded = rows.select(*rows.columns, F.explode(_substring_needles(max_len)).alias("_needle"))
    return exploded.join(needles, "_needle").select("genre", *rows.columns)


def scored_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """``(mid, genres, avg)`` for every movie row with at least one rating."""
    return movies.select("mid", "genres").join(average_scores(ratings), "mid", "inner")


def averaged_genre_candidates(
    movies: DataFrame, averages: DataFrame, genres: Iterable[str] = DEFAULT_GENRES
) -> DataFrame:
    """``genre_candidates`` from per-movie averages ``(mid, avg)`` computed elsewhere."""
    scored = movies.select("mid", "genres").join(averages.select("mid", "avg"), "mid", "inner")
    return match_genre_list(scored, genres).select(F.col("genre").alias("genres"), "mid", "avg")


def genre_candidates(
    movies: DataFrame, ratings: DataFrame, genres: Iterable[str] = DEFAULT_GENRES
) -> DataFrame:
    """Each rated movie row once per listed genre it matches: ``(genres, mid, avg)``."""
    matched = match_genre_list(scored_movies(movies, ratings), genres)
    return matched.select(F.col("genre").alias("genres"), "mid", "avg")


def genre_table_candidates(movies: DataFrame, ratings: DataFrame, genre_table: DataFrame) -> DataFrame:
    """As ``genre_candidates`` but with the genres of a table (column ``genre``)."""
    matched = match_genre_table(scored_movies(movies, ratings), genre_table)
    return matched.select(F.col("genre").alias("genres"), "mid", "avg")


def top_k_per_genre(candidates: DataFrame, k: int = 10) -> DataFrame:
    """The first ``k`` candidates of each genre: ``(genres, rank, mid, score)``.

    Order is ``avg`` descending with NaN above every number and null last, ties
    by ascending ``mid``; the cut may fall inside a tie.  The rank filter sits
    directly on the window, so Spark keeps only ``k`` rows per genre and task
    before the shuffle (``WindowGroupLimit``).
    """
    order = Window.partitionBy("genres").orderBy(F.col("avg").desc_nulls_last(), F.asc("mid"))
    return (
        candidates.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("genres", F.col("rank").cast("int"), "mid", F.col("avg").alias("score"))
    )


def genre_recommendations(ranked: DataFrame) -> DataFrame:
    """Nest each genre's ranked rows into one best-first list: ``(genres, recs)``."""
    gathered = ranked.groupBy("genres").agg(
        F.sort_array(F.collect_list(F.struct("rank", "mid", "score"))).alias("_ranked")
    )
    recs = F.transform("_ranked", lambda r: F.struct(r["mid"].alias("mid"), r["score"].alias("score")))
    return gathered.select("genres", recs.alias("recs"))


def best_movies_per_genre(
    movies: DataFrame, ratings: DataFrame, genres: Iterable[str] = DEFAULT_GENRES, k: int = 10
) -> DataFrame:
    """The ``k`` best-rated movies of each listed genre by average score."""
    return top_k_per_genre(genre_candidates(movies, ratings, genres), k)


def best_movies_all_genres(
    movies: DataFrame, ratings: DataFrame, genre_table: DataFrame, k: int = 10
) -> DataFrame:
    """The ``k`` best-rated movies of every genre in a genre table."""
    return top_k_per_genre(genre_table_candidates(movies, ratings, genre_table), k)


def genre_movie_counts(movies: DataFrame, ratings: DataFrame, genre_table: DataFrame) -> DataFrame:
    """Per listed genre, the matching movie rows and how many of them are rated.

    Output ``(genre, movies, rated_movies)``; genres matching nothing get zeros.
    """
    rated = ratings.select("mid").distinct().withColumn("_rated", F.lit(1))
    flagged = movies.select("mid", "genres").join(rated, "mid", "left")
    counts = (
        match_genre_table(flagged, genre_table)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"), F.count("_rated").alias("rated_movies"))
    )
    listed = genre_table.select("genre")
    return listed.join(counts, "genre", "left").select(
        "genre",
        F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies"),
        F.coalesce("rated_movies", F.lit(0)).cast("bigint").alias("rated_movies"),
    )


def _numeric_scores(ratings: DataFrame) -> DataFrame:
    """The ratings with NaN scores as null: they count as rows but not in a group's mean."""
    return ratings.withColumn("score", F.when(~F.isnan("score"), F.col("score")))


def genre_average_scores(movies: DataFrame, ratings: DataFrame, genre_table: DataFrame) -> DataFrame:
    """Rating rows and mean score per listed genre: ``(genre, ratings, avg)``.

    A rating belongs to every genre its movie matches (by the movie's
    greatest catalogue row).  Ratings are first reduced to one row per movie
    (rows, score sum, numeric count), so a movie with a large share of all
    ratings enters the genre match as a single row.  Null and NaN scores count
    as rows and are left out of the mean.  Genres without rated movies get 0
    and null.
    """
    per_movie = _numeric_scores(ratings).groupBy("mid").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("total"), F.count("score").alias("numeric")
    )
    rated = distinct_movies(movies).select("mid", "genres").join(per_movie, "mid")
    sums = (
        match_genre_table(rated, genre_table)
        .groupBy("genre")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("numeric").alias("numeric"))
    )
    return genre_table.select("genre").join(sums, "genre", "left").select(
        "genre",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("ratings"),
        (F.col("total") / F.when(F.col("numeric") > 0, F.col("numeric"))).alias("avg"),
    )


def user_genre_affinity(movies: DataFrame, ratings: DataFrame, genre_table: DataFrame) -> DataFrame:
    """Rating rows and mean score of each user in each listed genre: ``(uid, genre, ratings, avg)``.

    A rating belongs to every listed genre its movie matches (by the movie's
    greatest catalogue row, case-insensitive substring, as elsewhere).  The
    matched genres are first folded into one array per movie, so the rating
    join is keyed one-to-one by movie id and its hot movies are joined by a
    bounded broadcast (``split_hot_join``).  The per-(user, genre) aggregate is
    partial per task before its shuffle, so a user with a large share of all
    ratings reaches the final stage as a few rows per genre.  Ratings of
    movies outside the catalogue or matching no listed genre give no row;
    null and NaN scores count as rows and are left out of the mean.
    """
    per_movie = (
        match_genre_table(distinct_movies(movies).select("mid", "genres"), genre_table)
        .groupBy("mid")
        .agg(F.collect_set("genre").alias("matched"))
    )
    joined = split_hot_join(_numeric_scores(ratings).select("uid", "mid", "score"), per_movie, "mid", "inner")
    return (
        joined.select("uid", "score", F.explode("matched").alias("genre"))
        .groupBy("uid", "genre")
        .agg(F.count(F.lit(1)).alias("ratings"), F.avg("score").alias("avg"))
    )


def genre_monthly_ratings(
    movies: DataFrame, ratings: DataFrame, genre_table: DataFrame, tz: str = "UTC"
) -> DataFrame:
    """Rating rows and mean score per listed genre and calendar month: ``(genre, yearmonth, ratings, avg)``.

    A genre's popularity over time.  Ratings are first reduced to per-movie
    monthly totals (a partial aggregate before the shuffle), so the genre
    match joins at most one row per movie and month, never raw ratings, and a
    heavily rated movie adds no skew.  A rating belongs to every listed genre
    its movie matches (by the movie's greatest catalogue row); months and
    genres without ratings have no row.  Null and NaN scores count as rows and
    are left out of the mean.
    """
    totals = movie_month_totals(_numeric_scores(ratings), tz)
    genres = match_genre_table(distinct_movies(movies).select("mid", "genres"), genre_table).select("mid", "genre")
    numeric = F.sum("numeric")
    return (
        totals.join(genres, "mid")
        .groupBy("genre", "yearmonth")
        .agg(F.sum("count").alias("ratings"), (F.sum("total") / F.when(numeric > 0, numeric)).alias("avg"))
    )


def weighted_best_movies(
    movies: DataFrame, ratings: DataFrame, genre_table: DataFrame, k: int = 10, m: int = 100
) -> DataFrame:
    """The ``k`` best movies of every listed genre by a shrunk average: ``(genres, rank, mid, score)``.

    A movie's mean score counts as much as its number of scores, the mean of all scores
    as much as ``m``, so a movie with two perfect ratings does not top its genre.
    Only finite scores count.  A movie matches a genre if any of its catalogue rows
    does.  Scores are rounded to 6 decimals, ties go to the smaller id.
    """
    usable = ratings.where(F.abs("score") < float("inf"))
    sums = usable.groupBy("mid").agg(F.sum("score").alias("total"), F.count("score").alias("votes"))
    overall = sums.agg((F.sum("total") / F.sum("votes")).alias("mean"))
    shrunk = F.round((F.col("total") + m * F.col("mean")) / (F.col("votes") + m), 6)
    scores = sums.crossJoin(F.broadcast(overall)).select("mid", shrunk.alias("avg"))  # one row beside every movie
    matched = match_genre_table(movies.select("mid", "genres").join(scores, "mid"), genre_table)
    candidates = matched.select(F.col("genre").alias("genres"), "mid", "avg").distinct()
    return top_k_per_genre(candidates, k)
