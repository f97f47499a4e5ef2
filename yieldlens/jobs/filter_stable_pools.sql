-- Listed rows of every day that pass the stablecoin filter; copies once.
SELECT DISTINCT pool, CAST(fetched_at AS DATE) AS run_date, chain, project, symbol, tvlUsd, apy, apyBase,
       apyReward, rewardTokens
FROM pool_feed
WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
  AND apy IS NOT NULL AND apy <> 0
