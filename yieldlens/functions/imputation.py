"""Imputation of missing yield components.

A missing component is null or the staging marker -1.  When both components
are missing the whole yield counts as reward and the base as zero; any
component still missing afterwards becomes zero.  The total yield ``apy`` is
never changed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yieldlens.functions.numeric import APY_TYPE, apy_literal

# Staging writes this marker for a yield component the source left out.
MISSING = -1


def _missing(c: Column) -> Column:
    return c.isNull() | (c == MISSING)


def impute_both_missing(df: DataFrame, apy="apy", base="apybase", reward="apyreward") -> DataFrame:
    """Both components missing: reward takes ``apy`` and base becomes 0."""
    both = _missing(F.col(base)) & _missing(F.col(reward))
    return df.withColumns({
        reward: F.when(both, F.col(apy)).otherwise(F.col(reward)).cast(APY_TYPE),
        base: F.when(both, apy_literal(0)).otherwise(F.col(base)).cast(APY_TYPE),
    })


def impute_one_missing(df: DataFrame, base="apybase", reward="apyreward") -> DataFrame:
    """Any component still missing becomes 0 (not ``apy`` minus the other)."""
    return df.withColumns({
        base: F.when(_missing(F.col(base)), apy_literal(0)).otherwise(F.col(base)).cast(APY_TYPE),
        reward: F.when(_missing(F.col(reward)), apy_literal(0)).otherwise(F.col(reward)).cast(APY_TYPE),
    })


def impute_yields(df: DataFrame, apy="apy", base="apybase", reward="apyreward") -> DataFrame:
    """Both rules in order, as one projection."""
    return impute_one_missing(impute_both_missing(df, apy, base, reward), base, reward)
