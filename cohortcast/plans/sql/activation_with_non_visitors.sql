-- with: cohort
, allm AS (
  SELECT m.*, COALESCE(w.active_weeks, 0) AS active_weeks
  FROM (SELECT DISTINCT entitlement, platform, billing_frequency, user_id, start_dt
        FROM pairs WHERE user_id IS NOT NULL) m
  LEFT JOIN mweeks w ON m.entitlement = w.entitlement AND m.platform = w.platform
    AND m.billing_frequency IS NOT DISTINCT FROM w.billing_frequency
    AND m.user_id = w.user_id AND m.start_dt = w.start_dt
), r AS (
  SELECT allm.* FROM allm JOIN snapshots s
    ON s.user_id = allm.user_id AND s.partition_dt = allm.start_dt + 28
)
SELECT start_dt, COUNT(*) AS members,
       CAST(SUM(CASE WHEN active_weeks = 4 THEN 1 ELSE 0 END) AS BIGINT) AS activated,
       SUM(CASE WHEN active_weeks = 4 THEN 1 ELSE 0 END) / COUNT(*) AS pct_wau,
       AVG(CASE WHEN active_weeks >= 1 THEN 1.0 ELSE 0.0 END) AS visitor_share
FROM r GROUP BY start_dt
