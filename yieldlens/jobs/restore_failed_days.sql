-- Snapshots of days without a listing: the last good listing with the day's values from the history.
WITH bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
listed AS (
  SELECT b.d, f.* FROM bad b JOIN pool_feed f ON CAST(f.fetched_at AS DATE) < b.d
  WHERE CAST(f.fetched_at AS DATE) NOT IN (SELECT d FROM bad)
  QUALIFY row_number() OVER (PARTITION BY b.d, f.pool ORDER BY f.fetched_at DESC) = 1),
points AS (
  SELECT pool_id, CAST(substr("timestamp", 1, 10) AS DATE) AS day, tvlUsd, apy, apyBase, apyReward FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND tvlUsd IS NOT NULL AND apy IS NOT NULL
    AND abs(round(apy, 5)) < 1000 AND (apyBase IS NULL OR abs(round(apyBase, 5)) < 1000)
    AND (apyReward IS NULL OR abs(round(apyReward, 5)) < 1000)
  QUALIFY row_number() OVER (PARTITION BY pool_id, day
          ORDER BY CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP), fetched_at, tvlUsd, apy,
          apyBase NULLS LAST, apyReward NULLS LAST) = 1),
typed AS (
  SELECT l.pool AS pool_id, l.d AS date_, CAST(l.fetched_at AS DATE) AS listed_on, chain, project, symbol,
         CAST(round(p.tvlUsd) AS BIGINT) AS tvlusd, CAST(round(p.apy, 5) AS DECIMAL(8,5)) AS apy,
         CAST(nullif(round(p.apyBase, 5), -1) AS DECIMAL(8,5)) AS b, CAST(nullif(round(p.apyReward, 5), -1) AS DECIMAL(8,5)) AS rw
  FROM listed l JOIN points p ON p.pool_id = l.pool AND p.day = l.d
  WHERE symbol IN ('USDT', 'USDC', 'DAI') AND p.tvlUsd > 1e6 AND p.apy <> 0 AND length(project) <= 40 AND length(chain) <= 30)
SELECT pool_id, date_, listed_on, chain, project, symbol, tvlusd, apy, coalesce(b, 0) AS apybase,
       CASE WHEN b IS NULL AND rw IS NULL THEN apy ELSE coalesce(rw, 0) END AS apyreward
FROM typed
