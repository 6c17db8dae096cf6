-- with: cohort
, m AS (
  SELECT CAST(date_trunc('month', start_dt) AS DATE) AS month, COUNT(*) AS members,
         CAST(SUM(activated) AS BIGINT) AS activated, SUM(activated) / COUNT(*) AS pct_wau
  FROM act GROUP BY 1
)
SELECT a.month, a.members, a.activated, a.pct_wau, (a.pct_wau - b.pct_wau) * 100 AS change_points
FROM m a LEFT JOIN m b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
