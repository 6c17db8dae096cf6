-- with: cohort
SELECT start_dt, user_id, entitlement, platform, billing_frequency, active_weeks, activated,
       save, erp, crossplatform
FROM act
