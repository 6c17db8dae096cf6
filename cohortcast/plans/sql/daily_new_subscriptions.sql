WITH p AS (
  SELECT subscriber_id,
         CASE WHEN COUNT(DISTINCT platform) + MAX(CASE WHEN platform IS NULL THEN 1 ELSE 0 END) > 1
              THEN 'mixed' ELSE MAX(platform) END AS platform
  FROM plans GROUP BY subscriber_id
)
SELECT CAST(timezone('America/New_York', s.start_ts) AS DATE) AS start_dt, s.entitlement, p.platform,
       COUNT(*) AS n_subs, COUNT(DISTINCT s.user_id) AS n_users
FROM subscriptions s LEFT JOIN p USING (subscriber_id)
WHERE s.start_ts IS NOT NULL
GROUP BY ALL
