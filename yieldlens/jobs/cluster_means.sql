-- Mean raw value per non-empty cluster.
WITH RECURSIVE bad AS (SELECT DISTINCT CAST(fetched_at AS DATE) AS d FROM pool_feed WHERE status <> 'success'),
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
toks AS (
  SELECT DISTINCT run_date, chain, address
  FROM (SELECT CAST(fetched_at AS DATE) AS run_date, chain, unnest(rewardTokens) AS address FROM kept)
  WHERE address IS NOT NULL),
listed AS (
  SELECT name AS chain, arg_max(id, seq) AS platform FROM asset_platforms
  WHERE id IS NOT NULL AND id <> '' GROUP BY name),
overrides(chain, platform) AS (
  VALUES ('Arbitrum', 'arbitrum-one'), ('Polygon', 'polygon-pos'), ('BSC', 'binance-smart-chain'), ('Tron', 'tron')),
pm AS (
  SELECT chain, platform FROM listed WHERE chain NOT IN (SELECT chain FROM overrides)
  UNION ALL SELECT chain, platform FROM overrides),
resolved AS (
  SELECT t.run_date, t.chain, t.address, coalesce(pm.platform, '') AS platform
  FROM toks t LEFT JOIN pm ON t.chain = pm.chain),
docs AS (
  SELECT CAST(fetched_at AS DATE) AS run_date, platform, address, symbol,
         market_data.total_value_locked.usd AS tvl_usd, market_data.mcap_to_tvl_ratio AS mcap_to_tvl_ratio,
         market_data.fdv_to_tvl_ratio AS fdv_to_tvl_ratio, market_data.market_cap.usd AS market_cap_usd,
         market_data.market_cap_rank AS market_cap_rank, market_data.fully_diluted_valuation.usd AS fdv_usd,
         market_data.price_change_percentage_24h AS pc24, market_data.price_change_percentage_7d AS pc7,
         market_data.price_change_percentage_30d AS pc30, market_data.price_change_percentage_60d AS pc60,
         market_data.price_change_percentage_200d AS pc200
  FROM token_market
  WHERE error IS NULL AND status IS NULL AND market_data IS NOT NULL AND platform <> ''
  QUALIFY row_number() OVER (PARTITION BY CAST(fetched_at AS DATE), platform, address ORDER BY fetched_at DESC) = 1),
stoks AS (
  SELECT r.run_date, x.symbol, r.chain, r.address AS contract_addr,
         coalesce(CAST(round(tvl_usd) AS BIGINT), -1) AS tvl,
         coalesce(CAST(mcap_to_tvl_ratio AS FLOAT), -1) AS mcap_to_tvl,
         coalesce(CAST(fdv_to_tvl_ratio AS FLOAT), -1) AS fdv_to_tvl,
         coalesce(CAST(round(market_cap_usd) AS BIGINT), -1) AS mcap,
         coalesce(CAST(round(market_cap_rank) AS SMALLINT), -1) AS market_cap_rank,
         coalesce(CAST(round(fdv_usd) AS BIGINT), -1) AS fdv,
         coalesce(CAST(pc24 AS FLOAT), 0) AS price_change_24h, coalesce(CAST(pc7 AS FLOAT), 0) AS price_change_7d,
         coalesce(CAST(pc30 AS FLOAT), 0) AS price_change_30d, coalesce(CAST(pc60 AS FLOAT), 0) AS price_change_60d,
         coalesce(CAST(pc200 AS FLOAT), 0) AS price_change_200d
  FROM resolved r JOIN docs x ON r.run_date = x.run_date AND r.platform = x.platform AND r.address = x.address
  WHERE x.symbol IS NOT NULL AND length(x.symbol) <= 10 AND length(r.chain) <= 30
    AND (x.market_cap_rank IS NULL OR round(x.market_cap_rank) <= 32767)),
tsnap AS (
  SELECT contract_addr, run_date AS date_, symbol, chain, tvl, mcap_to_tvl, fdv_to_tvl, mcap, market_cap_rank, fdv,
         price_change_24h, price_change_7d, price_change_30d, price_change_60d, price_change_200d
  FROM stoks
  QUALIFY row_number() OVER (PARTITION BY contract_addr, run_date
          ORDER BY chain, tvl, mcap_to_tvl, fdv_to_tvl, mcap, market_cap_rank, fdv, price_change_24h,
                   price_change_7d, price_change_30d, price_change_60d, price_change_200d, symbol) = 1),
feats AS (
  SELECT contract_addr, date_, feature, x, raw, CAST(round(x * 1000000) AS BIGINT) AS v FROM (
    SELECT contract_addr, date_, 'pc_24h' AS feature, abs(CAST(price_change_24h AS DOUBLE)) AS x, CAST(price_change_24h AS DOUBLE) AS raw FROM tsnap WHERE mcap >= 0
    UNION ALL SELECT contract_addr, date_, 'pc_7d', abs(CAST(price_change_7d AS DOUBLE)), CAST(price_change_7d AS DOUBLE) FROM tsnap WHERE mcap >= 0
    UNION ALL SELECT contract_addr, date_, 'pc_30d', abs(CAST(price_change_30d AS DOUBLE)), CAST(price_change_30d AS DOUBLE) FROM tsnap WHERE mcap >= 0
    UNION ALL SELECT contract_addr, date_, 'pc_60d', abs(CAST(price_change_60d AS DOUBLE)), CAST(price_change_60d AS DOUBLE) FROM tsnap WHERE mcap >= 0
    UNION ALL SELECT contract_addr, date_, 'pc_200d', abs(CAST(price_change_200d AS DOUBLE)), CAST(price_change_200d AS DOUBLE) FROM tsnap WHERE mcap >= 0
    UNION ALL SELECT contract_addr, date_, 'mcap', ln(CAST(mcap AS DOUBLE) + 1), CAST(mcap AS DOUBLE) FROM tsnap WHERE mcap >= 0)),
dv AS (SELECT feature, v, count(*) AS cnt FROM feats GROUP BY ALL),
nd AS (SELECT feature, count(*) AS n FROM dv GROUP BY feature),
init AS (
  SELECT r.feature, list_sort(list(DISTINCT r.v)) AS c
  FROM (SELECT feature, v, row_number() OVER (PARTITION BY feature ORDER BY v) AS rn FROM dv) r JOIN nd USING (feature)
  WHERE r.rn IN ((n + 9) // 10, (3 * n + 9) // 10, (5 * n + 9) // 10, (7 * n + 9) // 10, (9 * n + 9) // 10)
  GROUP BY r.feature),
km(it, feature, c, done) AS (
  SELECT 0, feature, c, false FROM init
  UNION ALL
  SELECT it + 1, feature, newc, newc = c FROM (
    SELECT it, feature, c,
           list_transform(range(1, len(c) + 1),
             lambda i: coalesce(list_filter(upd, lambda e: e.idx = i)[1].nv, c[i])) AS newc
    FROM (
      SELECT it, feature, c, list(struct_pack(idx := idx, nv := nv)) AS upd
      FROM (
        SELECT it, feature, c, idx, CAST(sum(CAST(v AS HUGEINT) * cnt) // sum(cnt) AS BIGINT) AS nv
        FROM (
          SELECT k.it, k.feature, k.c, dv.v, dv.cnt,
                 1 + len(list_filter(range(1, len(k.c)), lambda j: 2 * dv.v > k.c[j] + k.c[j + 1])) AS idx
          FROM km k JOIN dv ON dv.feature = k.feature
          WHERE NOT k.done AND k.it < 30)
        GROUP BY it, feature, c, idx)
      GROUP BY it, feature, c))),
fin AS (SELECT feature, arg_max(c, it) AS c FROM km GROUP BY feature),
assign AS (
  SELECT f.*, fin.c, 1 + len(list_filter(range(1, len(fin.c)), lambda j: 2 * f.v > fin.c[j] + fin.c[j + 1])) AS cluster
  FROM feats f JOIN fin USING (feature)),
cs AS (
  SELECT feature, cluster, any_value(c[cluster]) AS centre, count(*) AS members, avg(raw) AS raw_mean,
         avg(abs(raw)) AS raw_abs_mean
  FROM assign GROUP BY feature, cluster),
rk AS (
  SELECT feature, cluster, CAST(row_number() OVER (PARTITION BY feature
           ORDER BY CASE WHEN feature = 'mcap' THEN raw_mean ELSE -abs(raw_mean) END, centre) AS SMALLINT) AS rating,
         CAST(row_number() OVER (PARTITION BY feature
           ORDER BY CASE WHEN feature = 'mcap' THEN raw_mean ELSE -raw_abs_mean END, centre) AS SMALLINT) AS rating_mean_abs
  FROM cs),
sr AS (
  SELECT a.contract_addr, a.date_, a.feature, rk.rating, rk.rating_mean_abs
  FROM assign a JOIN rk USING (feature, cluster)),
rated AS (
  SELECT contract_addr, date_,
         max(rating) FILTER (WHERE feature = 'pc_24h') AS stability_24h,
         max(rating) FILTER (WHERE feature = 'pc_7d') AS stability_7d,
         max(rating) FILTER (WHERE feature = 'pc_30d') AS stability_30d,
         max(rating) FILTER (WHERE feature = 'pc_60d') AS stability_60d,
         max(rating) FILTER (WHERE feature = 'pc_200d') AS stability_200d,
         max(rating) FILTER (WHERE feature = 'mcap') AS mcap_rating,
         max(rating_mean_abs) FILTER (WHERE feature = 'pc_24h') AS abs_24h,
         max(rating_mean_abs) FILTER (WHERE feature = 'pc_7d') AS abs_7d,
         max(rating_mean_abs) FILTER (WHERE feature = 'pc_30d') AS abs_30d,
         max(rating_mean_abs) FILTER (WHERE feature = 'pc_60d') AS abs_60d,
         max(rating_mean_abs) FILTER (WHERE feature = 'pc_200d') AS abs_200d
  FROM sr GROUP BY contract_addr, date_),
coef AS (
  SELECT *, CAST(num AS DOUBLE) / CAST(120 AS DOUBLE) AS rew_token_coef
  FROM (SELECT *, 15 * mcap_rating + stability_24h + 2 * stability_7d + 3 * stability_30d + 4 * stability_60d
                  + 5 * stability_200d - 30 AS num
        FROM rated))
SELECT feature, CAST(cluster AS INTEGER) AS cluster, raw_mean FROM cs
