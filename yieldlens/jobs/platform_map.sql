-- Chain name -> platform id: last listed entry with an id wins, then fixed overrides.
WITH listed AS (
  SELECT name AS chain, arg_max(id, seq) AS platform FROM asset_platforms
  WHERE id IS NOT NULL AND id <> '' GROUP BY name),
overrides(chain, platform) AS (
  VALUES ('Arbitrum', 'arbitrum-one'), ('Polygon', 'polygon-pos'), ('BSC', 'binance-smart-chain'), ('Tron', 'tron'))
SELECT chain, platform FROM listed WHERE chain NOT IN (SELECT chain FROM overrides)
UNION ALL
SELECT chain, platform FROM overrides
