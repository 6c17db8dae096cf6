-- with: cohort
SELECT 'day_of_wk' AS dimension, day_of_wk AS level, COUNT(*) AS n_days, AVG(pct_wau) AS mean_pct_wau
FROM daily WHERE period = 'train' GROUP BY 2
UNION ALL
SELECT 'wk_of_yr', wk_of_yr, COUNT(*), AVG(pct_wau) FROM daily WHERE period = 'train' GROUP BY 2
