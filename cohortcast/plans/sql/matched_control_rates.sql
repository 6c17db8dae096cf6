-- with: cohort
, traits AS (
  SELECT start_dt, activated, concat_ws('/', entitlement, COALESCE(billing_frequency = 'monthly', FALSE), dayofweek(start_dt), strftime(start_dt, '%U')) AS kind
  FROM act
), rated AS (
  SELECT s.start_dt, s.activated,
         (SELECT avg(c.activated) FROM traits c WHERE c.kind = s.kind AND c.start_dt <= DATE '2022-02-28') AS control
  FROM traits s WHERE s.start_dt >= DATE '2022-03-01'
)
SELECT start_dt, CASE WHEN start_dt <= DATE '2022-04-13' THEN 'validation' ELSE 'score' END AS period,
       COUNT(*) AS members, COUNT(control) AS matched,
       avg(activated) FILTER (control IS NOT NULL) AS actual, avg(control) AS control_rate,
       (avg(activated) FILTER (control IS NOT NULL) - avg(control)) * 100 AS lift_points
FROM rated GROUP BY start_dt
