-- Successful history points with the written wall-clock time and date.
SELECT pool_id,
       CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
       CAST(substr("timestamp", 1, 10) AS DATE) AS day,
       fetched_at, tvlUsd, apy, apyBase, apyReward
FROM pool_points
WHERE status = 'success' AND "timestamp" IS NOT NULL
