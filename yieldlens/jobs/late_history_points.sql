-- Points landed two or more days after their date, from the first listing day on.
WITH pts AS (
  SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL)
SELECT DISTINCT pool_id, "timestamp", fetched_at, day, CAST(CAST(fetched_at AS DATE) - day AS INTEGER) AS lag_days
FROM pts
WHERE day >= DATE '2024-05-01' AND CAST(fetched_at AS DATE) - day >= 2
