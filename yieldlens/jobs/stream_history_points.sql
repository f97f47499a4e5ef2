-- One point per pool and day, the earliest landing winning.
WITH pts AS (
  SELECT pool_id, fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day
  FROM pool_points WHERE status = 'success' AND "timestamp" IS NOT NULL)
SELECT pool_id, day, point_ts, fetched_at, CAST(round(tvlUsd) AS BIGINT) AS tvlusd,
       CAST(round(apy, 5) AS DECIMAL(8,5)) AS apy, CAST(round(apyBase, 5) AS DECIMAL(8,5)) AS apybase,
       CAST(round(apyReward, 5) AS DECIMAL(8,5)) AS apyreward
FROM pts
QUALIFY row_number() OVER (PARTITION BY pool_id, day ORDER BY fetched_at, point_ts, tvlUsd NULLS LAST,
        apy NULLS LAST, apyBase NULLS LAST, apyReward NULLS LAST) = 1
