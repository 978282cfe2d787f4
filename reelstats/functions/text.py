"""Text rules of the delivery files: field stripping, number checks, substring match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a field: U+0000 through U+0020
# (control characters and the space), as the JVM's String.trim does.
STRIPPED_CHARS = "".join(chr(code) for code in range(0x21))

# An optional sign followed by ASCII decimal digits.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"

# A decimal score: optional sign, digits with an optional fraction, optional
# exponent; or one of the special values NaN, Infinity and -Infinity.
DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
SPECIAL_SCORES = ("NaN", "Infinity", "-Infinity")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_field(c: Column | str) -> Column:
    """Strip U+0000..U+0020 from both ends; unlike ``F.trim`` this also removes tabs and CR."""
    return F.btrim(_col(c), F.lit(STRIPPED_CHARS))


def is_integer_text(c: Column | str, type_name: str = "bigint") -> Column:
    """True when the text is a signed decimal integer that fits ``type_name``.

    The pattern rejects fractions and exponents that a lenient cast would
    truncate; ``try_cast`` rejects values outside the type's range.
    """
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast(type_name).isNotNull()


def is_decimal_score(c: Column | str) -> Column:
    """True when the text is a decimal number or NaN / Infinity / -Infinity."""
    c = _col(c)
    return c.rlike(DECIMAL_PATTERN) | c.isin(*SPECIAL_SCORES)


def contains_ignore_case(text: Column | str, needle: Column | str) -> Column:
    """Case-insensitive literal substring test; the needle is never a pattern."""
    needle_col = F.lit(needle) if isinstance(needle, str) else needle
    return F.lower(_col(text)).contains(F.lower(needle_col))
