-- with: cohort
SELECT yr, wk_of_yr, day_of_wk, start_dt, pct_save_in_mo1, pct_erp_in_mo1,
       pct_crossplatform_in_mo1, pct_ck_start, pct_monthly_start, pct_wau, period
FROM daily
