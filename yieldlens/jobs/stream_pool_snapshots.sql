-- Kept listing rows as imputed daily snapshots, one per (pool, day).
WITH kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0
    AND abs(round(apy, 5)) < 1000 AND (apyBase IS NULL OR abs(round(apyBase, 5)) < 1000)
    AND (apyReward IS NULL OR abs(round(apyReward, 5)) < 1000)),
s AS (
  SELECT pool AS pool_id, CAST(fetched_at AS DATE) AS date_, chain, project, symbol,
         CAST(round(tvlUsd) AS BIGINT) AS tvlusd, CAST(round(apy, 5) AS DECIMAL(8,5)) AS apy,
         CAST(round(apyBase, 5) AS DECIMAL(8,5)) AS b, CAST(round(apyReward, 5) AS DECIMAL(8,5)) AS rw
  FROM kept
  QUALIFY row_number() OVER (PARTITION BY pool, CAST(fetched_at AS DATE) ORDER BY fetched_at) = 1)
SELECT pool_id, date_, chain, project, symbol, tvlusd, apy,
       CASE WHEN b IS NULL OR b = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE b END AS apybase,
       CASE WHEN (b IS NULL OR b = -1) AND (rw IS NULL OR rw = -1) THEN (CASE WHEN apy = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apy END)
            WHEN rw IS NULL OR rw = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE rw END AS apyreward
FROM s
