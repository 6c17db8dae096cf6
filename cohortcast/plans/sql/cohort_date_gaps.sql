-- with: cohort
, spine AS (
  SELECT 'train' AS period, CAST(d AS DATE) AS missing_dt FROM range(DATE '2020-03-16', DATE '2022-03-01', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT 'validation', CAST(d AS DATE) FROM range(DATE '2022-03-01', DATE '2022-04-14', INTERVAL 1 DAY) t(d)
  UNION ALL
  SELECT 'score', CAST(d AS DATE) FROM range(DATE '2022-04-14',
         CAST((SELECT MAX(start_dt) FROM daily) + 1 AS TIMESTAMP), INTERVAL 1 DAY) t(d)
)
SELECT period, missing_dt,
       CASE WHEN missing_dt IN (SELECT start_dt FROM pairs) THEN 'no_member' ELSE 'no_start' END AS reason
FROM spine WHERE missing_dt NOT IN (SELECT start_dt FROM daily)
