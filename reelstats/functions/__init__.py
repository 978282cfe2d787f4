"""Column functions built from Spark built-ins (no Python evaluation)."""

from reelstats.functions.text import (
    contains_ignore_case,
    is_decimal_score,
    is_integer_text,
    strip_field,
)
from reelstats.functions.time import year_month

__all__ = [
    "contains_ignore_case",
    "is_decimal_score",
    "is_integer_text",
    "strip_field",
    "year_month",
]
