-- Stored history rows whose day the source now tells differently.
WITH bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
kept AS (
  SELECT DISTINCT pool AS pool_id, CAST(fetched_at AS DATE) AS run_date FROM pool_feed
  WHERE CAST(fetched_at AS DATE) NOT IN (SELECT d FROM bad)
    AND status = 'success' AND symbol IN ('USDT', 'USDC', 'DAI') AND tvlUsd > 1e6
    AND apy IS NOT NULL AND apy <> 0),
pts AS (
  SELECT DISTINCT pool_id, "timestamp", fetched_at, tvlUsd, apy, apyBase, apyReward,
         CAST(regexp_replace("timestamp", '(Z|[+-]\d{2}:?\d{2})$', '') AS TIMESTAMP) AS point_ts,
         CAST(substr("timestamp", 1, 10) AS DATE) AS day, CAST(fetched_at AS DATE) AS landed
  FROM pool_points
  WHERE status = 'success' AND "timestamp" IS NOT NULL AND tvlUsd IS NOT NULL AND apy IS NOT NULL
    AND abs(round(apy, 5)) < 1000 AND (apyBase IS NULL OR abs(round(apyBase, 5)) < 1000)
    AND (apyReward IS NULL OR abs(round(apyReward, 5)) < 1000)),
needs AS (SELECT pool_id, day, greatest(day, min(landed)) AS after FROM pts GROUP BY pool_id, day),
stored_on AS (
  SELECT n.pool_id, n.day, k.run_date AS run
  FROM needs n ASOF JOIN kept k ON n.pool_id = k.pool_id AND k.run_date >= n.after),
best AS (
  SELECT p.* FROM pts p JOIN stored_on s ON p.pool_id = s.pool_id AND p.day = s.day AND p.landed <= s.run
  QUALIFY row_number() OVER (PARTITION BY p.pool_id, p.day ORDER BY point_ts, fetched_at, tvlUsd NULLS LAST,
          apy NULLS LAST, apyBase NULLS LAST, apyReward NULLS LAST) = 1),
typed AS (
  SELECT pool_id, day AS date_, CAST(round(tvlUsd) AS BIGINT) AS tvlusd, CAST(round(apy, 5) AS DECIMAL(8,5)) AS apy,
         CAST(round(apyBase, 5) AS DECIMAL(8,5)) AS b, CAST(round(apyReward, 5) AS DECIMAL(8,5)) AS rw
  FROM best),
stored AS (
SELECT pool_id, date_, tvlusd, apy,
       CASE WHEN b IS NULL OR b = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE b END AS apybase,
       CASE WHEN (b IS NULL OR b = -1) AND (rw IS NULL OR rw = -1)
                 THEN (CASE WHEN apy = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apy END)
            WHEN rw IS NULL OR rw = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE rw END AS apyreward
FROM typed),
newest_best AS (
  SELECT p.* FROM pts p
  QUALIFY row_number() OVER (PARTITION BY p.pool_id, p.day ORDER BY point_ts, fetched_at DESC, tvlUsd NULLS LAST,
          apy NULLS LAST, apyBase NULLS LAST, apyReward NULLS LAST) = 1),
newest_typed AS (
  SELECT pool_id, day AS date_, CAST(round(tvlUsd) AS BIGINT) AS tvlusd, CAST(round(apy, 5) AS DECIMAL(8,5)) AS apy,
         CAST(round(apyBase, 5) AS DECIMAL(8,5)) AS b, CAST(round(apyReward, 5) AS DECIMAL(8,5)) AS rw
  FROM newest_best),
newest AS (
SELECT pool_id, date_, tvlusd, apy,
       CASE WHEN b IS NULL OR b = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE b END AS apybase,
       CASE WHEN (b IS NULL OR b = -1) AND (rw IS NULL OR rw = -1)
                 THEN (CASE WHEN apy = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE apy END)
            WHEN rw IS NULL OR rw = -1 THEN CAST(0 AS DECIMAL(8,5)) ELSE rw END AS apyreward
FROM newest_typed)
SELECT s.pool_id, s.date_, s.tvlusd AS old_tvlusd, n.tvlusd, s.apy AS old_apy, n.apy, s.apybase AS old_apybase, n.apybase,
       s.apyreward AS old_apyreward, n.apyreward
FROM stored s JOIN newest n ON s.pool_id = n.pool_id AND s.date_ = n.date_
WHERE (s.tvlusd, s.apy, s.apybase, s.apyreward) IS DISTINCT FROM (n.tvlusd, n.apy, n.apybase, n.apyreward)
