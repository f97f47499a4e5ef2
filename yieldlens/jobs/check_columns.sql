-- Staging rows of the latest listing day that break a column limit, with the reason.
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
  FROM resolved r JOIN docs x ON r.platform = x.platform AND r.address = x.address),
pc AS (
  SELECT pool AS pool_id, chain, project, symbol, CAST(round(tvlUsd) AS BIGINT) AS tvlusd, apy AS a,
         coalesce(apyBase, -1) AS b, coalesce(apyReward, -1) AS rw
  FROM kept),
pv AS (
  SELECT 'pools' AS table_name, pool_id AS ref, c AS column_name, reason FROM pc, LATERAL (VALUES
    ('chain', CASE WHEN chain IS NULL THEN 'null' WHEN length(chain) > 30 THEN 'too_long' END),
    ('project', CASE WHEN project IS NULL THEN 'null' WHEN length(project) > 50 THEN 'too_long' END),
    ('symbol', CASE WHEN symbol IS NULL THEN 'null' WHEN length(symbol) > 5 THEN 'too_long' END),
    ('pool_id', CASE WHEN pool_id IS NULL THEN 'null' WHEN length(pool_id) > 36 THEN 'too_long' END),
    ('tvlusd', CASE WHEN tvlusd IS NULL THEN 'null' END),
    ('apy', CASE WHEN a IS NULL THEN 'null' WHEN abs(round(a, 5)) >= 1000 THEN 'out_of_range' END),
    ('apybase', CASE WHEN abs(round(b, 5)) >= 1000 THEN 'out_of_range' END),
    ('apyreward', CASE WHEN abs(round(rw, 5)) >= 1000 THEN 'out_of_range' END)) AS v(c, reason)
  WHERE reason IS NOT NULL),
hp AS (
  SELECT DISTINCT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward
  FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND pool_id IN (SELECT pool FROM kept)
    AND CAST(substr("timestamp", 1, 10) AS DATE) <= (SELECT d FROM d)
    AND fetched_at < CAST((SELECT d FROM d) + INTERVAL 1 DAY AS TIMESTAMP)),
hv AS (
  SELECT 'history' AS table_name, pool_id AS ref, c AS column_name, reason FROM hp, LATERAL (VALUES
    ('tvlusd', CASE WHEN tvlUsd IS NULL THEN 'null' END),
    ('apy', CASE WHEN apy IS NULL THEN 'null' END),
    ('apy', CASE WHEN abs(round(apy, 5)) >= 1000 THEN 'out_of_range' END),
    ('apybase', CASE WHEN abs(round(coalesce(apyBase, -1), 5)) >= 1000 THEN 'out_of_range' END),
    ('apyreward', CASE WHEN abs(round(coalesce(apyReward, -1), 5)) >= 1000 THEN 'out_of_range' END)) AS v(c, reason)
  WHERE reason IS NOT NULL),
tv AS (
  SELECT 'tokens' AS table_name, address AS ref, c AS column_name, reason FROM enriched, LATERAL (VALUES
    ('symbol', CASE WHEN symbol IS NULL THEN 'null' WHEN length(symbol) > 10 THEN 'too_long' END),
    ('chain', CASE WHEN chain IS NULL THEN 'null' WHEN length(chain) > 30 THEN 'too_long' END),
    ('market_cap_rank', CASE WHEN round(market_cap_rank) > 32767 THEN 'out_of_range' END)) AS v(c, reason)
  WHERE reason IS NOT NULL)
SELECT DISTINCT * FROM (SELECT * FROM pv UNION ALL SELECT * FROM hv UNION ALL SELECT * FROM tv)
