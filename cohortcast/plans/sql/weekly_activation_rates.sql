-- with: cohort
, r AS (SELECT CAST(date_trunc('week', start_dt) AS DATE) AS week, COUNT(*) AS n_days, AVG(pct_wau) * 100 AS rate_pct
        FROM daily GROUP BY 1),
m AS (SELECT CAST(date_trunc('week', start_dt) AS DATE) AS week, COUNT(*) AS members FROM act GROUP BY 1)
SELECT r.week, r.n_days, m.members, r.rate_pct FROM r LEFT JOIN m USING (week)
