"""Calendar month of an epoch-seconds column in a given time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_time(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time in ``tz`` of an instant given in epoch seconds.

    The instant is built as a TIMESTAMP_NTZ from the epoch and shifted with
    ``convert_timezone``, so the result never depends on the session time zone.
    """
    seconds = F.col(epoch_seconds) if isinstance(epoch_seconds, str) else epoch_seconds
    utc_wall = F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    if tz == "UTC":
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_wall)


def year_month(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """The month of an epoch-seconds instant as the integer yyyyMM, as seen in ``tz``."""
    wall = local_time(epoch_seconds, tz)
    return (F.year(wall) * 100 + F.month(wall)).cast("int")
