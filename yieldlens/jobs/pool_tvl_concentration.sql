-- Locked value of kept pools by chain and project, and its part of the day's total.
WITH kept AS (
SELECT DISTINCT pool, CAST(fetched_at AS DATE) AS run_date, chain, project, symbol, tvlUsd, apy, apyBase,
       apyReward, rewardTokens
FROM pool_feed
WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
  AND apy IS NOT NULL AND apy <> 0)
SELECT run_date, chain, project, count(DISTINCT pool) AS pools, sum(tvlUsd) AS tvl_usd,
       sum(tvlUsd) / sum(sum(tvlUsd)) OVER (PARTITION BY run_date) AS share
FROM kept GROUP BY run_date, chain, project
