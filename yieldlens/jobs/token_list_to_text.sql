-- Kept pools' token lists in the legacy text form.
WITH kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0)
SELECT pool AS pool_id, CAST(fetched_at AS DATE) AS run_date,
       CASE WHEN rewardTokens IS NULL THEN 'None'
            ELSE '[' || array_to_string(list_transform(rewardTokens,
                   lambda t: CASE WHEN t IS NULL THEN 'None' ELSE '"' || t || '"' END), ', ') || ']'
       END AS rewardtokens
FROM kept
