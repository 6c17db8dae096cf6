-- with: cohort
SELECT yr, wk_of_yr, day_of_wk, start_dt, pct_save_in_mo1, pct_erp_in_mo1,
       pct_crossplatform_in_mo1, pct_ck_start, pct_monthly_start, pct_wau
FROM daily
WHERE start_dt BETWEEN DATE '2022-04-14' AND DATE '9999-12-31'
