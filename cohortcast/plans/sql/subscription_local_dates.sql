SELECT subscriber_id,
       timezone('America/New_York', start_ts) AS start_local,
       CAST(timezone('America/New_York', start_ts) AS DATE) AS start_dt,
       CAST(timezone('UTC', start_ts) AS DATE) AS utc_dt
FROM subscriptions
