SELECT user_id, COUNT(*) AS n_subs, MIN(start_ts) AS first_start, MAX(start_ts) AS last_start,
       COUNT(DISTINCT entitlement) AS n_products
FROM subscriptions WHERE user_id IS NOT NULL
GROUP BY user_id HAVING COUNT(*) >= 2
