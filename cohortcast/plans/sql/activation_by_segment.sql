-- with: cohort
SELECT start_dt, entitlement, billing_frequency, COUNT(*) AS members,
       CAST(SUM(activated) AS BIGINT) AS activated, SUM(activated) / COUNT(*) AS pct_wau
FROM act GROUP BY start_dt, entitlement, billing_frequency
