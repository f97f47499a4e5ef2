-- One landed point per pool and day.
WITH pts AS (
  SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL)
SELECT pool_id, day, point_ts, tvlUsd, apy, apyBase, apyReward FROM pts
QUALIFY row_number() OVER (PARTITION BY pool_id, day ORDER BY point_ts, fetched_at, tvlUsd NULLS LAST, apy NULLS LAST,
        apyBase NULLS LAST, apyReward NULLS LAST) = 1
