-- Staged history of the latest listing day's kept pools.
WITH d AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM pool_feed),
kept AS (
  SELECT DISTINCT pool FROM pool_feed
  WHERE CAST(fetched_at AS DATE) = (SELECT d FROM d)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
p AS (
  SELECT DISTINCT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward
  FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND pool_id IN (SELECT pool FROM kept)
    AND CAST(substr("timestamp", 1, 10) AS DATE) <= (SELECT d FROM d)
    AND fetched_at < CAST((SELECT d FROM d) + INTERVAL 1 DAY AS TIMESTAMP)),
r AS (
  SELECT pool_id, CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS ts,
         CAST(round(tvlUsd) AS BIGINT) AS tvlusd, round(apy, 5) AS a, round(coalesce(apyBase, -1), 5) AS b,
         round(coalesce(apyReward, -1), 5) AS rw
  FROM p WHERE tvlUsd IS NOT NULL AND apy IS NOT NULL)
SELECT pool_id, ts, tvlusd, CAST(a AS DECIMAL(8,5)) AS apy, CAST(b AS DECIMAL(8,5)) AS apybase,
       CAST(rw AS DECIMAL(8,5)) AS apyreward
FROM r WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000
