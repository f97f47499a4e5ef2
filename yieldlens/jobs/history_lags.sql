-- Stored history rows with lags of 7, 30 and 90 rows.
WITH d AS (SELECT CAST(max(fetched_at) AS DATE) AS d FROM pool_feed),
kept AS (
  SELECT DISTINCT * FROM pool_feed
  WHERE CAST(fetched_at AS DATE) = (SELECT d FROM d)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
r AS (
  SELECT pool AS pool_id, chain, project, symbol, CAST(round(tvlUsd) AS BIGINT) AS tvlusd,
         round(coalesce(apyBase, -1), 5) AS b, round(coalesce(apyReward, -1), 5) AS rw, round(apy, 5) AS a,
         rewardTokens AS rewardtokens
  FROM kept),
staged AS (
  SELECT pool_id, chain, project, symbol, tvlusd, CAST(b AS DECIMAL(8,5)) AS apybase,
         CAST(rw AS DECIMAL(8,5)) AS apyreward, CAST(a AS DECIMAL(8,5)) AS apy, rewardtokens
  FROM r
  WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000 AND tvlusd IS NOT NULL
    AND length(chain) <= 30 AND length(project) <= 50 AND length(symbol) <= 5 AND length(pool_id) <= 36),
snap AS (
  SELECT pool_id, (SELECT d FROM d) AS date_, chain, project, symbol, tvlusd,
         CASE WHEN apybase = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apybase END AS apybase,
         CASE WHEN apybase = -1 AND apyreward = -1 THEN (CASE WHEN apy = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apy END)
              WHEN apyreward = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apyreward END AS apyreward,
         apy
  FROM staged WHERE length(project) <= 40 AND length(chain) <= 30 AND length(symbol) <= 4),
p AS (
  SELECT DISTINCT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward
  FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND pool_id IN (SELECT pool FROM kept)
    AND CAST(substr("timestamp", 1, 10) AS DATE) <= (SELECT d FROM d)
    AND fetched_at < CAST((SELECT d FROM d) + INTERVAL 1 DAY AS TIMESTAMP)),
hr AS (
  SELECT pool_id, CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS ts, fetched_at,
         CAST(round(tvlUsd) AS BIGINT) AS tvlusd, round(apy, 5) AS a, round(coalesce(apyBase, -1), 5) AS b,
         round(coalesce(apyReward, -1), 5) AS rw
  FROM p WHERE tvlUsd IS NOT NULL AND apy IS NOT NULL),
hs AS (
  SELECT pool_id, ts, fetched_at, tvlusd, CAST(a AS DECIMAL(8,5)) AS apy, CAST(b AS DECIMAL(8,5)) AS apybase,
         CAST(rw AS DECIMAL(8,5)) AS apyreward
  FROM hr WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000),
win AS (
  SELECT pool_id, CAST(ts AS DATE) AS date_, tvlusd, apy, apybase, apyreward FROM hs
  QUALIFY row_number() OVER (PARTITION BY pool_id, CAST(ts AS DATE)
          ORDER BY ts, fetched_at, tvlusd, apy, CASE WHEN apybase = -1 THEN NULL ELSE apybase END NULLS LAST,
                   CASE WHEN apyreward = -1 THEN NULL ELSE apyreward END NULLS LAST) = 1),
hist AS (
  SELECT w.pool_id, s.date_ AS snapshot_date, w.date_, w.tvlusd, w.apy,
         CASE WHEN w.apybase = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE w.apybase END AS apybase,
         CASE WHEN w.apybase = -1 AND w.apyreward = -1 THEN w.apy
              WHEN w.apyreward = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE w.apyreward END AS apyreward
  FROM win w JOIN snap s ON w.pool_id = s.pool_id)
SELECT pool_id, date_, tvlusd, apy,
       lag(tvlusd, 7) OVER w AS tvllag7d, lag(apy, 7) OVER w AS apylag7d,
       lag(tvlusd, 30) OVER w AS tvllag30d, lag(apy, 30) OVER w AS apylag30d,
       lag(tvlusd, 90) OVER w AS tvllag90d, lag(apy, 90) OVER w AS apylag90d
FROM hist WINDOW w AS (PARTITION BY pool_id ORDER BY date_)
