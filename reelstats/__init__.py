"""reelstats: movie-catalogue, rating and tag analytics as Spark DataFrame jobs.

The library loads delimited movie, rating and tag files into typed tables,
publishes searchable movie documents with merged user tags, and computes
popularity, average scores and per-genre rankings.  Every step is a function
from DataFrames to a DataFrame made of Spark built-ins, so Catalyst plans the
whole job; the jobs in ``reelstats.plans`` wire those steps to stored tables.
"""

__version__ = "0.1.0"
