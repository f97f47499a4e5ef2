"""Parsing of history point timestamps written as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A zone designator at the end of the text: Z, +HH:MM or -HH:MM.
ZONE_SUFFIX = r"(Z|[+-]\d{2}:?\d{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_time(text: Column | str) -> Column:
    """The written wall-clock time, to the microsecond, offset ignored.

    Accepts ``2024-03-05T00:00:00.000Z``, ``...Z``, a space instead of ``T``
    and local times with ``+02:00`` style offsets; the written clock reading
    is kept as it is.  Unreadable text gives null instead of failing the job.
    """
    bare = F.regexp_replace(_col(text), ZONE_SUFFIX, "")
    return bare.try_cast("timestamp_ntz")


def point_day(text: Column | str) -> Column:
    """The date written in the first ten characters of the text."""
    return F.substring(_col(text), 1, 10).try_cast("date")


def wall_clock(value) -> Column:
    """A timestamp without zone, from a Python datetime, independent of any time zone.

    Built from text, so neither the Python process's nor the session's time
    zone shifts it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
