-- with: cohort
, c AS (SELECT start_dt, COUNT(*) AS m, SUM(activated) AS a FROM act GROUP BY start_dt)
SELECT d.start_dt, CAST(SUM(c.m) AS BIGINT) AS members_7d, CAST(SUM(c.a) AS BIGINT) AS activated_7d,
       SUM(c.a) / SUM(c.m) AS pct_wau_7d
FROM c d JOIN c ON c.start_dt BETWEEN d.start_dt - 6 AND d.start_dt
GROUP BY d.start_dt
