"""Post time columns.

Statuses carry ``created_at`` as ``Www Mmm dd HH:mm:ss +hhmm yyyy``.  Spark's
parser refuses the day-of-week letter, so the first four characters (the
weekday and its space) are cut and the rest is parsed with the offset
honoured.  Text that does not fit becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CREATED_AT_PATTERN = "MMM dd HH:mm:ss Z yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_created_at(c) -> Column:
    """``created_at`` text to a timestamp; NULL when it does not fit."""
    return F.try_to_timestamp(F.substring(_col(c), 5, 1 << 20), F.lit(CREATED_AT_PATTERN))


def created_at_unix(c) -> Column:
    """``created_at`` text to epoch seconds (bigint); NULL when it does not fit."""
    return F.unix_seconds(parse_created_at(c))


def format_unix(c) -> Column:
    """Epoch seconds to ``yyyy-MM-dd HH:mm:ss`` text in the session zone (UTC in jobs)."""
    return F.from_unixtime(_col(c), "yyyy-MM-dd HH:mm:ss")


def format_created_at(c) -> Column:
    """Epoch seconds of a post to its readable UTC time text."""
    return format_unix(c)


def floor_seconds(c) -> Column:
    """Whole epoch seconds of a timestamp, rounding down."""
    return F.floor(F.unix_micros(_col(c)) / F.lit(1_000_000)).cast("bigint")
