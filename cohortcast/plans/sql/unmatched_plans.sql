SELECT 'no_plan' AS side, subscriber_id, CAST(1 AS BIGINT) AS n_rows FROM subscriptions s
WHERE NOT EXISTS (SELECT 1 FROM plans p WHERE p.subscriber_id = s.subscriber_id)
UNION ALL
SELECT 'no_subscription', subscriber_id, COUNT(*) FROM plans p
WHERE NOT EXISTS (SELECT 1 FROM subscriptions s WHERE s.subscriber_id = p.subscriber_id)
GROUP BY subscriber_id
