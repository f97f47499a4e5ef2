-- Distinct project names of at most 40 characters.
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
  FROM r WHERE abs(a) < 1000 AND abs(b) < 1000 AND abs(rw) < 1000)
SELECT DISTINCT project AS project_name FROM staged WHERE length(project) <= 40
