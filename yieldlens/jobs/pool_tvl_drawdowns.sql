-- Every pair of days of a pool, the deepest fall first.
WITH series AS (
WITH pts AS (
  SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL)
SELECT pool_id, day, point_ts, tvlUsd, apy, apyBase, apyReward FROM pts
QUALIFY row_number() OVER (PARTITION BY pool_id, day ORDER BY point_ts, fetched_at, tvlUsd NULLS LAST, apy NULLS LAST,
        apyBase NULLS LAST, apyReward NULLS LAST) = 1),
d AS (SELECT pool_id, day, tvlUsd AS tvl FROM series WHERE tvlUsd >= 0),
falls AS (
  SELECT i.pool_id, i.day AS peak_day, j.day AS trough_day, i.tvl AS peak_tvl, j.tvl AS trough_tvl, 1 - j.tvl / i.tvl AS drawdown
  FROM d i JOIN d j ON i.pool_id = j.pool_id AND i.day <= j.day
  WHERE i.tvl > 0),
deepest AS (
  SELECT * FROM falls
  QUALIFY row_number() OVER (PARTITION BY pool_id ORDER BY drawdown DESC, trough_day, peak_day) = 1)
SELECT pool_id, peak_day, trough_day, peak_tvl, trough_tvl, drawdown,
       CASE WHEN drawdown > 0 THEN (SELECT min(d.day) FROM d WHERE d.pool_id = x.pool_id AND d.day > x.trough_day AND d.tvl >= x.peak_tvl) END AS recovered_day
FROM deepest x
