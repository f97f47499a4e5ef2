-- Readable token replies, flattened.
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
WHERE error IS NULL AND status IS NULL AND market_data IS NOT NULL
