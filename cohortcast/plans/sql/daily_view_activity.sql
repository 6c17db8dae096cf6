WITH s AS (SELECT DISTINCT CAST(user_id AS VARCHAR) AS t FROM subscriptions WHERE user_id IS NOT NULL)
SELECT view_dt, COUNT(*) AS n_views, COUNT(DISTINCT user_id) AS viewers,
       COUNT(DISTINCT CASE WHEN user_id IN (SELECT t FROM s) THEN user_id END) AS subscriber_viewers
FROM page_views WHERE view_dt IS NOT NULL GROUP BY view_dt
