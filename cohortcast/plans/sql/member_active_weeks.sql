-- with: cohort
SELECT entitlement, platform, billing_frequency, user_id, start_dt, active_weeks, n_views FROM mweeks
