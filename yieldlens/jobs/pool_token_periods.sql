-- Stretches of a pool's kept days whose lists all name a token.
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
numbered AS (
  SELECT pool_id, run_date, rewardtokens, row_number() OVER w AS nth, max(run_date) OVER (PARTITION BY pool_id) AS latest
  FROM staged WINDOW w AS (PARTITION BY pool_id ORDER BY run_date)),
listed AS (
  SELECT DISTINCT pool_id, run_date, nth, latest, rew_token_addr
  FROM (SELECT pool_id, run_date, nth, latest, unnest(rewardtokens) AS rew_token_addr FROM numbered)
  WHERE rew_token_addr IS NOT NULL),
marked AS (
  SELECT *, coalesce(nth - lag(nth) OVER w, 0) <> 1 AS starts FROM listed
  WINDOW w AS (PARTITION BY pool_id, rew_token_addr ORDER BY run_date)),
counted AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY pool_id, rew_token_addr ORDER BY run_date) AS period FROM marked)
SELECT pool_id, rew_token_addr, min(run_date) AS valid_from, max(run_date) AS valid_to, count(*) AS days,
       max(run_date) = max(latest) AS is_current
FROM counted GROUP BY pool_id, rew_token_addr, period
