"""Risk-adjusted yields of stablecoin liquidity pools, computed with Spark.

The package turns landed pool listings, pool history points and reward-token
market documents into a layered Parquet warehouse (staging, detail, marts),
rates every reward token by price stability and market capitalisation with a
reproducible distributed one-dimensional k-means, and publishes marts that
discount each pool's reward yield by those ratings.

Layout:

* ``sources``    declared-schema scans of landed tables and the warehouse store
* ``functions``  column expressions (rounding, parsing, imputation, keys)
* ``operators``  DataFrame -> DataFrame building blocks
* ``plans``      the warehouse steps: staging, detail, scoring, marts, daily run
* ``streaming``  Structured Streaming ingestion of landed rows
* ``jobs``       runnable entry points taking ``(spark, landing_dir)``
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
