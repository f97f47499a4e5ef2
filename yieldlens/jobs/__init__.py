"""Runnable jobs.  Each takes ``(spark, landing_dir)`` and returns a DataFrame.

``landing_dir`` is a folder of landed tables (``pool_feed``, ``pool_points``,
``token_market``, ``asset_platforms``, ``staged_pools``).  Jobs for one run
day default to the latest landed listing day.  Jobs that write a warehouse
put it in a new folder below the session's ``spark.checkpoint.dir`` and
return what they read back from it.
"""
