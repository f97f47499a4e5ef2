-- Holes in each pool's daily history.
WITH pts AS (
  SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL)
SELECT pool_id, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS days_present,
       CAST(max(day) - min(day) + 1 - count(DISTINCT day) AS BIGINT) AS missing_days
FROM pts GROUP BY pool_id
