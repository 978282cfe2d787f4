"""Declared records of the catalogue, rating and tag tables and of every result."""

from pyspark.sql import types as T

TEXT_FIELDS = (
    "name",
    "descri",
    "timelong",
    "issue",
    "shoot",
    "language",
    "genres",
    "actors",
    "directors",
)

MOVIE = T.StructType(
    [T.StructField("mid", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
)

RATING = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

TAG = T.StructType(
    [
        T.StructField("uid", T.LongType()),
        T.StructField("mid", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("timestamp", T.IntegerType()),
    ]
)

LINE = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())]
)

MOVIE_UPDATE = T.StructType(
    [T.StructField("update_id", T.LongType())] + list(MOVIE.fields)
)

MOVIE_DOCUMENT = T.StructType(list(MOVIE.fields) + [T.StructField("tags", T.StringType())])

GENRE_LIST = T.StructType([T.StructField("genre", T.StringType())])

REJECT = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("line_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)

RECOMMENDATION = T.StructType(
    [T.StructField("mid", T.LongType()), T.StructField("score", T.DoubleType())]
)

OUTPUT_COUNT = T.StructType(
    [T.StructField("output", T.StringType()), T.StructField("rows", T.LongType())]
)

# Names of the stored base tables and of the four statistics tables.
MOVIES, RATINGS, TAGS, DOCUMENTS, REJECTS = "movies", "ratings", "tags", "documents", "rejects"
RATE_MORE_MOVIES = "rate_more_movies"
RATE_MORE_RECENTLY_MOVIES = "rate_more_recently_movies"
AVERAGE_MOVIES = "average_movies"
GENRES_TOP_MOVIES = "genres_top_movies"

# The genres the statistics job ranks unless told otherwise.
DEFAULT_GENRES = ("Action", "Adventure")

RATING_COUNT = T.StructType(
    [T.StructField("mid", T.LongType()), T.StructField("count", T.LongType())]
)
