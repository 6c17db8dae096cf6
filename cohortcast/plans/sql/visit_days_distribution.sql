-- with: cohort
SELECT CASE WHEN start_dt <= DATE '2022-02-28' THEN 'train'
            WHEN start_dt <= DATE '2022-04-13' THEN 'validation' ELSE 'score' END AS period,
       visit_days, COUNT(*) AS members
FROM mweeks GROUP BY 1, 2
