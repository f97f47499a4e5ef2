"""Typed rounding of landed doubles into warehouse column types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Yields are stored as percent with five decimals: numeric(8,5).
APY_TYPE = DecimalType(8, 5)
# The largest yield magnitude numeric(8,5) holds is just below this.
APY_LIMIT = 1000
# The largest value a smallint column holds.
SMALLINT_MAX = 32767


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round a double half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(c), scale)


def to_bigint(c: Column | str) -> Column:
    """Round half away from zero to a whole number stored as bigint."""
    return round_half_away(c, 0).try_cast("bigint")


def apy_in_range(c: Column | str) -> Column:
    """True when the yield, rounded to five decimals, fits numeric(8,5)."""
    return F.abs(round_half_away(c, 5)) < APY_LIMIT


def to_apy(c: Column | str) -> Column:
    """Round half away from zero to five decimals as decimal(8,5).

    A magnitude of 1000 or more does not fit and gives null; callers reject
    such rows before they reach a table.
    """
    return round_half_away(c, 5).try_cast(APY_TYPE)


def apy_literal(value) -> Column:
    return F.lit(value).cast(APY_TYPE)
