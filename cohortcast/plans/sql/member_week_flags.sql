-- with: cohort
SELECT entitlement, platform, billing_frequency, user_id, start_dt,
       week1, week2, week3, week4, other_weeks, active_weeks
FROM mweeks
