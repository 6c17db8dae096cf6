SELECT subscriber_id, COUNT(*) AS n_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT p2.platform, p2.billing_frequency FROM plans p2
             WHERE p2.subscriber_id = p.subscriber_id)) AS BIGINT) AS n_distinct,
       CASE WHEN (SELECT COUNT(*) FROM (SELECT DISTINCT p2.platform, p2.billing_frequency FROM plans p2
             WHERE p2.subscriber_id = p.subscriber_id)) = 1 THEN 'repeat' ELSE 'conflict' END AS kind
FROM plans p GROUP BY subscriber_id HAVING COUNT(*) > 1
