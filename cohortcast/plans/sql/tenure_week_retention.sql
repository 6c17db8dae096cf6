-- with: cohort
, d AS (
  SELECT start_dt, COUNT(*) AS members, SUM(week1) AS w1, SUM(week2) AS w2, SUM(week3) AS w3, SUM(week4) AS w4
  FROM mweeks GROUP BY start_dt
)
SELECT start_dt, k AS week, members,
       CAST(CASE k WHEN 1 THEN w1 WHEN 2 THEN w2 WHEN 3 THEN w3 ELSE w4 END AS BIGINT) AS visitors,
       CASE k WHEN 1 THEN w1 WHEN 2 THEN w2 WHEN 3 THEN w3 ELSE w4 END / members AS share
FROM d, (SELECT CAST(unnest([1, 2, 3, 4]) AS INTEGER) AS k)
