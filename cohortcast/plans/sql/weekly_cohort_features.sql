-- with: cohort
SELECT CAST(date_trunc('week', start_dt) AS DATE) AS week_start, COUNT(*) AS members,
       avg(CASE WHEN save >= 1 THEN 1.0 ELSE 0.0 END) AS pct_save_in_mo1,
       avg(CASE WHEN erp >= 1 THEN 1.0 ELSE 0.0 END) AS pct_erp_in_mo1,
       avg(CAST(crossplatform AS DOUBLE)) AS pct_crossplatform_in_mo1,
       avg(CASE WHEN entitlement = 'ck' THEN 1.0 ELSE 0.0 END) AS pct_ck_start,
       avg(CASE WHEN billing_frequency = 'monthly' THEN 1.0 ELSE 0.0 END) AS pct_monthly_start,
       avg(CAST(activated AS DOUBLE)) AS pct_wau
FROM act GROUP BY 1
