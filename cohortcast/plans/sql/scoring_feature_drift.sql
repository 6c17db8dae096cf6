-- with: cohort
, w AS (SELECT period, pct_save_in_mo1, pct_erp_in_mo1, pct_crossplatform_in_mo1,
          pct_ck_start, pct_monthly_start FROM daily),
l AS (SELECT * FROM w UNPIVOT INCLUDE NULLS (x FOR covariate IN (pct_save_in_mo1, pct_erp_in_mo1, pct_crossplatform_in_mo1, pct_ck_start, pct_monthly_start))),
g AS (
  SELECT covariate, AVG(x) FILTER (WHERE period = 'train') AS train_mean,
         stddev_pop(x) FILTER (WHERE period = 'train') AS train_stddev,
         AVG(x) FILTER (WHERE period = 'score') AS score_mean
  FROM l GROUP BY 1
)
SELECT covariate, train_mean, train_stddev, score_mean,
       CASE WHEN train_stddev <> 0 THEN (score_mean - train_mean) / train_stddev END AS z
FROM g
