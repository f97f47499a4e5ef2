-- One typed snapshot per (platform, address, day) from the first readable reply.
SELECT platform, address, CAST(fetched_at AS DATE) AS date_, symbol,
       coalesce(CAST(round(market_data.total_value_locked.usd) AS BIGINT), -1) AS tvl,
       coalesce(CAST(market_data.mcap_to_tvl_ratio AS FLOAT), -1) AS mcap_to_tvl,
       coalesce(CAST(market_data.fdv_to_tvl_ratio AS FLOAT), -1) AS fdv_to_tvl,
       coalesce(CAST(round(market_data.market_cap.usd) AS BIGINT), -1) AS mcap,
       coalesce(CAST(round(market_data.market_cap_rank) AS BIGINT), -1) AS market_cap_rank,
       coalesce(CAST(round(market_data.fully_diluted_valuation.usd) AS BIGINT), -1) AS fdv,
       coalesce(CAST(market_data.price_change_percentage_24h AS FLOAT), 0) AS price_change_24h,
       coalesce(CAST(market_data.price_change_percentage_7d AS FLOAT), 0) AS price_change_7d,
       coalesce(CAST(market_data.price_change_percentage_30d AS FLOAT), 0) AS price_change_30d,
       coalesce(CAST(market_data.price_change_percentage_60d AS FLOAT), 0) AS price_change_60d,
       coalesce(CAST(market_data.price_change_percentage_200d AS FLOAT), 0) AS price_change_200d
FROM token_market
WHERE error IS NULL AND status IS NULL AND market_data IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY platform, address, CAST(fetched_at AS DATE) ORDER BY fetched_at) = 1
