-- Landed responses per source, day and outcome.
WITH r AS (
  SELECT 'pools' AS source, CAST(fetched_at AS DATE) AS day,
         CASE WHEN status = 'success' THEN 'ok' ELSE 'failed' END AS outcome FROM pool_feed
  UNION ALL
  SELECT 'history', CAST(fetched_at AS DATE),
         CASE WHEN status = 'success' THEN 'ok' ELSE 'failed' END FROM pool_points
  UNION ALL
  SELECT 'tokens', CAST(fetched_at AS DATE),
         CASE WHEN error IS NOT NULL THEN 'skip' WHEN status IS NOT NULL THEN 'retry' ELSE 'ok' END
  FROM token_market)
SELECT source, day, outcome, count(*) AS rows FROM r GROUP BY ALL
