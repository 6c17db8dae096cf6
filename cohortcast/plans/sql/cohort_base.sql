pairs AS (
  SELECT s.subscriber_id, s.user_id, s.entitlement,
         CAST(timezone('America/New_York', s.start_ts) AS DATE) AS start_dt,
         p.platform, p.billing_frequency
  FROM subscriptions s JOIN plans p ON s.subscriber_id = p.subscriber_id
  WHERE s.entitlement IN ('ck', 'ada') AND s.start_ts IS NOT NULL AND p.platform = 'iOS'
    AND CAST(timezone('America/New_York', s.start_ts) AS DATE) >= DATE '2020-03-16'
),
members0 AS (
  SELECT DISTINCT entitlement, platform, billing_frequency, user_id, start_dt FROM pairs
),
wviews AS (
  SELECT m.entitlement, m.platform, m.billing_frequency, m.user_id, m.start_dt,
         v.partition_dt, v.view_dt,
         CASE WHEN ceil(date_diff('day', m.start_dt, v.view_dt) / 7.0) = 0 THEN 1
              ELSE CAST(ceil(date_diff('day', m.start_dt, v.view_dt) / 7.0) AS INTEGER) END AS week
  FROM members0 m JOIN page_views v
    ON CAST(m.user_id AS VARCHAR) = v.user_id
   AND date_diff('day', m.start_dt, v.partition_dt) BETWEEN 0 AND 27
),
mweeks AS (
  SELECT entitlement, platform, billing_frequency, user_id, start_dt,
         CAST(COUNT(DISTINCT week) AS BIGINT) AS active_weeks,
         CAST(COUNT(*) AS BIGINT) AS n_views,
         CAST(COUNT(DISTINCT view_dt) AS BIGINT) AS visit_days,
         CAST(MAX(CASE WHEN week = 1 THEN 1 ELSE 0 END) AS INTEGER) AS week1,
         CAST(MAX(CASE WHEN week = 2 THEN 1 ELSE 0 END) AS INTEGER) AS week2,
         CAST(MAX(CASE WHEN week = 3 THEN 1 ELSE 0 END) AS INTEGER) AS week3,
         CAST(MAX(CASE WHEN week = 4 THEN 1 ELSE 0 END) AS INTEGER) AS week4,
         CAST(COUNT(DISTINCT CASE WHEN week < 1 OR week > 4 THEN week END) AS BIGINT) AS other_weeks
  FROM wviews
  GROUP BY entitlement, platform, billing_frequency, user_id, start_dt
),
act AS (
  SELECT m.start_dt, m.user_id, m.entitlement, m.platform, m.billing_frequency, m.active_weeks,
         CAST(CASE WHEN m.active_weeks = 4 THEN 1 ELSE 0 END AS INTEGER) AS activated,
         s.save, s.erp, s.crossplatform
  FROM mweeks m JOIN snapshots s
    ON s.user_id = m.user_id AND s.partition_dt = m.start_dt + 28
),
daily AS (
  SELECT CAST(year(start_dt) AS INTEGER) AS yr,
         CAST(strftime(start_dt, '%U') AS INTEGER) AS wk_of_yr,
         CAST(dayofweek(start_dt) + 1 AS INTEGER) AS day_of_wk,
         start_dt,
         avg(CASE WHEN save >= 1 THEN 1.0 ELSE 0.0 END) AS pct_save_in_mo1,
         avg(CASE WHEN erp >= 1 THEN 1.0 ELSE 0.0 END) AS pct_erp_in_mo1,
         avg(CAST(crossplatform AS DOUBLE)) AS pct_crossplatform_in_mo1,
         avg(CASE WHEN entitlement = 'ck' THEN 1.0 ELSE 0.0 END) AS pct_ck_start,
         avg(CASE WHEN billing_frequency = 'monthly' THEN 1.0 ELSE 0.0 END) AS pct_monthly_start,
         avg(CAST(activated AS DOUBLE)) AS pct_wau,
         CASE WHEN start_dt <= DATE '2022-02-28' THEN 'train'
              WHEN start_dt <= DATE '2022-04-13' THEN 'validation' ELSE 'score' END AS period
  FROM act
  GROUP BY start_dt
)
