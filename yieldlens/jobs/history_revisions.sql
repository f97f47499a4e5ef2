-- Points landed again with different values.
WITH pts AS (
  SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL),
g AS (
  SELECT pool_id, point_ts, count(DISTINCT (tvlUsd, apy, apyBase, apyReward)) AS versions,
         arg_min_null(tvlUsd, (fetched_at, tvlUsd IS NULL, tvlUsd)) AS first_tvl,
         arg_max_null(tvlUsd, (fetched_at, tvlUsd IS NOT NULL, -tvlUsd)) AS last_tvl
  FROM pts GROUP BY ALL)
SELECT pool_id, point_ts, versions, first_tvl, last_tvl FROM g WHERE versions >= 2
