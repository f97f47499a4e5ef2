-- The first rule that keeps a listed pool out of its day's main mart.
WITH bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
listed AS (SELECT DISTINCT * FROM pool_feed),
points AS (
  SELECT DISTINCT pool_id, CAST(substr("timestamp", 1, 10) AS DATE) AS day FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND tvlUsd IS NOT NULL AND apy IS NOT NULL
    AND CAST(fetched_at AS DATE) <= CAST(substr("timestamp", 1, 10) AS DATE)
    AND abs(round(apy, 5)) < 1000 AND abs(round(coalesce(apyBase, 0), 5)) < 1000 AND abs(round(coalesce(apyReward, 0), 5)) < 1000)
SELECT pool, fetched_at, CAST(fetched_at AS DATE) AS run_date,
  CASE WHEN CAST(fetched_at AS DATE) IN (SELECT d FROM bad) THEN 'failed_day'
       WHEN symbol NOT IN ('USDT', 'USDC', 'DAI') THEN 'symbol'
       WHEN tvlUsd IS NULL OR tvlUsd <= 1e6 THEN 'tvl'
       WHEN apy IS NULL OR apy = 0 THEN 'apy'
       WHEN length(chain) > 30 OR length(project) > 40 OR length(pool) > 36 OR abs(round(apy, 5)) >= 1000
            OR abs(round(coalesce(apyBase, 0), 5)) >= 1000 OR abs(round(coalesce(apyReward, 0), 5)) >= 1000 THEN 'limits'
       WHEN NOT EXISTS (SELECT 1 FROM points p WHERE p.pool_id = pool AND p.day = CAST(fetched_at AS DATE)) THEN 'no_point'
       WHEN len(list_filter(coalesce(rewardTokens, []), lambda a: a IS NOT NULL)) = 0 THEN 'no_token'
       ELSE 'published' END AS reason
FROM listed
