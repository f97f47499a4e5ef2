-- Rows, distinct rows and duplicates per landed table and landing day.
WITH f AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM pool_feed GROUP BY ALL),
     fd AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM (SELECT DISTINCT * FROM pool_feed) GROUP BY ALL),
     p AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM pool_points GROUP BY ALL),
     pd AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM (SELECT DISTINCT * FROM pool_points) GROUP BY ALL),
     t AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM token_market GROUP BY ALL),
     td AS (SELECT CAST(fetched_at AS DATE) AS day, count(*) AS c FROM (SELECT DISTINCT * FROM token_market) GROUP BY ALL)
SELECT 'pool_feed' AS table_name, f.day, f.c AS rows, fd.c AS distinct_rows, f.c - fd.c AS duplicate_rows
FROM f JOIN fd USING (day)
UNION ALL
SELECT 'pool_points', p.day, p.c, pd.c, p.c - pd.c FROM p JOIN pd USING (day)
UNION ALL
SELECT 'token_market', t.day, t.c, td.c, t.c - td.c FROM t JOIN td USING (day)
