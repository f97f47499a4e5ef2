-- Requests of each daily run that no usable response answered on its day.
WITH bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
kept AS (
  SELECT DISTINCT pool, CAST(fetched_at AS DATE) AS run_date, chain, rewardTokens FROM pool_feed
  WHERE CAST(fetched_at AS DATE) NOT IN (SELECT d FROM bad)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
overrides(chain, platform) AS (
  VALUES ('Arbitrum', 'arbitrum-one'), ('Polygon', 'polygon-pos'), ('BSC', 'binance-smart-chain'), ('Tron', 'tron')),
pm AS (
  SELECT name AS chain, arg_max(id, seq) AS platform FROM asset_platforms
  WHERE id IS NOT NULL AND id <> '' AND name NOT IN (SELECT chain FROM overrides) GROUP BY name
  UNION ALL SELECT chain, platform FROM overrides),
named AS (SELECT run_date, chain, unnest(rewardTokens) AS id FROM kept),
requests AS (
  SELECT DISTINCT run_date, 'history' AS source, '' AS platform, pool AS id FROM kept
  UNION ALL
  SELECT DISTINCT run_date, 'tokens', coalesce(pm.platform, ''), id FROM named LEFT JOIN pm USING (chain) WHERE id IS NOT NULL),
replies AS (
  SELECT CAST(fetched_at AS DATE) AS run_date, 'history' AS source, '' AS platform, pool_id AS id, status = 'success' AS usable
  FROM pool_points
  UNION ALL
  SELECT CAST(fetched_at AS DATE), 'tokens', platform, address, error IS NOT NULL OR status IS NULL FROM token_market)
SELECT run_date, source, platform, id, CASE WHEN count(usable) > 0 THEN 'refused' ELSE 'none' END AS reason
FROM requests LEFT JOIN replies USING (run_date, source, platform, id)
GROUP BY ALL HAVING NOT coalesce(bool_or(usable), false)
