-- Distinct chains named by staged pools or staged tokens, at most 30 characters.
WITH bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE CAST(fetched_at AS DATE) NOT IN (SELECT d FROM bad)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
r AS (
  SELECT pool AS pool_id, CAST(fetched_at AS DATE) AS run_date, chain, project, symbol,
         CAST(round(tvlUsd) AS BIGINT) AS tvlusd, round(coalesce(apyBase, -1), 5) AS b,
         round(coalesce(apyReward, -1), 5) AS rw, round(apy, 5) AS a, rewardTokens AS rewardtokens
  FROM kept),
staged AS (
  SELECT pool_id, run_date, chain, project, symbol, tvlusd, CAST(b AS DECIMAL(8,5)) AS apybase,
         CAST(rw AS DECIMAL(8,5)) AS apyreward, CAST(a AS DECIMAL(8,5)) AS apy, rewardtokens
  FROM r WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000),
toks AS (
  SELECT DISTINCT run_date, chain, address
  FROM (SELECT CAST(fetched_at AS DATE) AS run_date, chain, unnest(rewardTokens) AS address FROM kept)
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
  SELECT t.run_date, t.chain, t.address, coalesce(pm.platform, '') AS platform
  FROM toks t LEFT JOIN pm ON t.chain = pm.chain),
docs AS (
  SELECT CAST(fetched_at AS DATE) AS run_date, platform, address, symbol,
         market_data.total_value_locked.usd AS tvl_usd, market_data.mcap_to_tvl_ratio AS mcap_to_tvl_ratio,
         market_data.fdv_to_tvl_ratio AS fdv_to_tvl_ratio, market_data.market_cap.usd AS market_cap_usd,
         market_data.market_cap_rank AS market_cap_rank, market_data.fully_diluted_valuation.usd AS fdv_usd,
         market_data.price_change_percentage_24h AS pc24, market_data.price_change_percentage_7d AS pc7,
         market_data.price_change_percentage_30d AS pc30, market_data.price_change_percentage_60d AS pc60,
         market_data.price_change_percentage_200d AS pc200
  FROM token_market
  WHERE error IS NULL AND status IS NULL AND market_data IS NOT NULL AND platform <> ''
  QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AS DATE), platform, address ORDER BY fetched_at DESC) = 1),
stoks AS (
  SELECT r.run_date, x.symbol, r.chain, r.address AS contract_addr,
         coalesce(CAST(round(tvl_usd) AS BIGINT), -1) AS tvl,
         coalesce(CAST(mcap_to_tvl_ratio AS FLOAT), -1) AS mcap_to_tvl,
         coalesce(CAST(fdv_to_tvl_ratio AS FLOAT), -1) AS fdv_to_tvl,
         coalesce(CAST(round(market_cap_usd) AS BIGINT), -1) AS mcap,
         coalesce(CAST(round(market_cap_rank) AS SMALLINT), -1) AS market_cap_rank,
         coalesce(CAST(round(fdv_usd) AS BIGINT), -1) AS fdv,
         coalesce(CAST(pc24 AS FLOAT), 0) AS price_change_24h, coalesce(CAST(pc7 AS FLOAT), 0) AS price_change_7d,
         coalesce(CAST(pc30 AS FLOAT), 0) AS price_change_30d, coalesce(CAST(pc60 AS FLOAT), 0) AS price_change_60d,
         coalesce(CAST(pc200 AS FLOAT), 0) AS price_change_200d
  FROM resolved r JOIN docs x ON r.run_date = x.run_date AND r.platform = x.platform AND r.address = x.address
  WHERE x.symbol IS NOT NULL AND length(x.symbol) <= 10 AND length(r.chain) <= 30
    AND (x.market_cap_rank IS NULL OR round(x.market_cap_rank) <= 32767)),
tsnap AS (
  SELECT contract_addr, run_date AS date_, symbol, chain, tvl, mcap_to_tvl, fdv_to_tvl, mcap, market_cap_rank, fdv,
         price_change_24h, price_change_7d, price_change_30d, price_change_60d, price_change_200d
  FROM stoks
  QUALIFY row_number() OVER (PARTITION BY contract_addr, run_date
          ORDER BY chain, tvl, mcap_to_tvl, fdv_to_tvl, mcap, market_cap_rank, fdv, price_change_24h,
                   price_change_7d, price_change_30d, price_change_60d, price_change_200d, symbol) = 1)
SELECT chain FROM staged WHERE length(chain) <= 30 UNION SELECT chain FROM stoks WHERE length(chain) <= 30
