SELECT start_dt,
       CAST(year(start_dt) AS INTEGER) AS yr,
       CAST(strftime(start_dt, '%U') AS INTEGER) AS wk_of_yr,
       CAST(dayofweek(start_dt) + 1 AS INTEGER) AS day_of_wk,
       CAST(date_trunc('week', start_dt) AS DATE) AS week_start
FROM (SELECT DISTINCT CAST(timezone('America/New_York', start_ts) AS DATE) AS start_dt
      FROM subscriptions WHERE start_ts IS NOT NULL)
