-- Distinct (chain, address) named by the latest listing day's kept pools.
WITH d AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM pool_feed),
kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE CAST(fetched_at AS DATE) = (SELECT d FROM d)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
toks AS (
  SELECT DISTINCT chain, address FROM (SELECT chain, unnest(rewardTokens) AS address FROM kept)
  WHERE address IS NOT NULL),
listed AS (
  SELECT name AS chain, arg_max(id, seq) AS platform FROM asset_platforms
  WHERE id IS NOT NULL AND id <> '' GROUP BY name),
overrides(chain, platform) AS (
  VALUES ('Arbitrum', 'arbitrum-one'), ('Polygon', 'polygon-pos'), ('BSC', 'binance-smart-chain'), ('Tron', 'tron')),
pm AS (
  SELECT chain, platform FROM listed WHERE chain NOT IN (SELECT chain FROM overrides)
  UNION ALL SELECT chain, platform FROM overrides),
resolved AS (
  SELECT t.chain, t.address, coalesce(pm.platform, '') AS platform FROM toks t LEFT JOIN pm ON t.chain = pm.chain),
docs AS (
  SELECT platform, address, fetched_at, symbol,
         market_data.total_value_locked.usd AS tvl_usd, market_data.mcap_to_tvl_ratio AS mcap_to_tvl_ratio,
         market_data.fdv_to_tvl_ratio AS fdv_to_tvl_ratio, market_data.market_cap.usd AS market_cap_usd,
         market_data.market_cap_rank AS market_cap_rank, market_data.fully_diluted_valuation.usd AS fdv_usd,
         market_data.price_change_percentage_24h AS price_change_24h,
         market_data.price_change_percentage_7d AS price_change_7d,
         market_data.price_change_percentage_30d AS price_change_30d,
         market_data.price_change_percentage_60d AS price_change_60d,
         market_data.price_change_percentage_200d AS price_change_200d
  FROM token_market
  WHERE CAST(fetched_at AS DATE) = (SELECT d FROM d) AND error IS NULL AND status IS NULL
    AND market_data IS NOT NULL AND platform <> ''
  QUALIFY row_number() OVER (PARTITION BY platform, address ORDER BY fetched_at DESC) = 1),
enriched AS (
  SELECT r.chain, r.address, r.platform, x.symbol, x.tvl_usd, x.mcap_to_tvl_ratio, x.fdv_to_tvl_ratio,
         x.market_cap_usd, x.market_cap_rank, x.fdv_usd, x.price_change_24h, x.price_change_7d,
         x.price_change_30d, x.price_change_60d, x.price_change_200d
  FROM resolved r JOIN docs x ON r.platform = x.platform AND r.address = x.address)
SELECT chain, address FROM toks
