-- with: cohort
, w AS (SELECT period, start_dt, pct_save_in_mo1, pct_erp_in_mo1, pct_crossplatform_in_mo1,
          pct_ck_start, pct_monthly_start, pct_wau FROM daily),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (v FOR column_name IN (pct_save_in_mo1, pct_erp_in_mo1, pct_crossplatform_in_mo1, pct_ck_start, pct_monthly_start, pct_wau)))
SELECT period, column_name, COUNT(*) AS n_days, CAST(COUNT(*) - COUNT(v) AS BIGINT) AS n_null,
       AVG(v) AS mean, stddev_pop(v) AS stddev, MIN(v) AS min, MAX(v) AS max
FROM l GROUP BY 1, 2
