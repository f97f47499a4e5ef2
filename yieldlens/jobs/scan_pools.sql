-- Every landed listing row with its run date.
SELECT pool, CAST(fetched_at AS DATE) AS run_date, fetched_at, status, chain, project, symbol,
       tvlUsd, apy, apyBase, apyReward, rewardTokens, poolMeta
FROM pool_feed
