-- with: cohort
SELECT subscriber_id, user_id, entitlement, start_dt, platform, billing_frequency FROM pairs
