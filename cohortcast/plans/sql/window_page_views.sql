-- with: cohort
SELECT p.subscriber_id, p.user_id, p.start_dt, v.partition_dt, v.view_dt,
       CAST(date_diff('day', p.start_dt, v.partition_dt) AS INTEGER) AS arrival_day,
       CAST(date_diff('day', p.start_dt, v.view_dt) AS INTEGER) AS view_day,
       CASE WHEN ceil(date_diff('day', p.start_dt, v.view_dt) / 7.0) = 0 THEN 1
            ELSE CAST(ceil(date_diff('day', p.start_dt, v.view_dt) / 7.0) AS INTEGER) END AS week
FROM pairs p JOIN page_views v
  ON CAST(p.user_id AS VARCHAR) = v.user_id
 AND date_diff('day', p.start_dt, v.partition_dt) BETWEEN 0 AND 27
