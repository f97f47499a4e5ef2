-- Addresses with readable documents under two or more platforms.
SELECT address, count(DISTINCT platform) AS n_platforms, list_sort(list(DISTINCT platform)) AS platforms
FROM token_market
WHERE error IS NULL AND status IS NULL AND market_data IS NOT NULL
GROUP BY address HAVING count(DISTINCT platform) >= 2
