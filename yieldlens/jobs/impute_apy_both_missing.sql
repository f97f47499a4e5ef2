-- Staged pools: both components missing -> reward takes the whole yield, base 0.
WITH kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
r AS (
  SELECT pool AS pool_id, CAST(fetched_at AS DATE) AS run_date, round(coalesce(apyBase, -1), 5) AS b,
         round(coalesce(apyReward, -1), 5) AS rw, round(apy, 5) AS a
  FROM kept),
s AS (
  SELECT pool_id, run_date, CAST(a AS DECIMAL(8,5)) AS apy, CAST(b AS DECIMAL(8,5)) AS apybase,
         CAST(rw AS DECIMAL(8,5)) AS apyreward
  FROM r WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000)
SELECT pool_id, run_date, apy,
       CASE WHEN apybase = -1 AND apyreward = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apybase END AS apybase,
       CASE WHEN apybase = -1 AND apyreward = -1 THEN apy ELSE apyreward END AS apyreward
FROM s
