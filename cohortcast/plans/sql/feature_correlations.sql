-- with: cohort
, l AS (SELECT * FROM daily UNPIVOT INCLUDE NULLS (v FOR covariate IN (
  pct_save_in_mo1, pct_erp_in_mo1, pct_crossplatform_in_mo1, pct_ck_start, pct_monthly_start)))
, b AS (SELECT period, covariate, CASE WHEN pct_wau IS NOT NULL THEN v END AS x, CASE WHEN v IS NOT NULL THEN pct_wau END AS y FROM l)
SELECT period, covariate, COUNT(x) AS n_days,
       CASE WHEN COUNT(x) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0
            THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END AS correlation
FROM b GROUP BY 1, 2
