-- History points of the pools kept on the latest listing day.
WITH d AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM pool_feed),
kept AS (
  SELECT DISTINCT pool FROM pool_feed
  WHERE CAST(fetched_at AS DATE) = (SELECT d FROM d)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0)
SELECT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward
FROM pool_points
WHERE status = 'success' AND "timestamp" IS NOT NULL AND pool_id IN (SELECT pool FROM kept)
