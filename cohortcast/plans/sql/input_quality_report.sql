WITH t AS (
  SELECT 'subscriptions' AS table_name, (SELECT COUNT(*) FROM subscriptions) AS n_rows,
         (SELECT COUNT(*) FROM subscriptions) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM subscriptions)) AS repeated_rows
  UNION ALL SELECT 'plans', (SELECT COUNT(*) FROM plans),
         (SELECT COUNT(*) FROM plans) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM plans))
  UNION ALL SELECT 'page_views', (SELECT COUNT(*) FROM page_views),
         (SELECT COUNT(*) FROM page_views) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM page_views))
  UNION ALL SELECT 'snapshots', (SELECT COUNT(*) FROM snapshots),
         (SELECT COUNT(*) FROM snapshots) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM snapshots))
), c AS (
  SELECT 'subscriptions' AS table_name, 'subscriber_id' AS column_name, COUNT(*) - COUNT(subscriber_id) AS n_null, COUNT(DISTINCT subscriber_id) AS n_distinct FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'user_id', COUNT(*) - COUNT(user_id), COUNT(DISTINCT user_id) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'entitlement', COUNT(*) - COUNT(entitlement), COUNT(DISTINCT entitlement) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'start_ts', COUNT(*) - COUNT(start_ts), COUNT(DISTINCT start_ts) FROM subscriptions
  UNION ALL SELECT 'subscriptions', 'offer_code', COUNT(*) - COUNT(offer_code), COUNT(DISTINCT offer_code) FROM subscriptions
  UNION ALL SELECT 'plans', 'subscriber_id', COUNT(*) - COUNT(subscriber_id), COUNT(DISTINCT subscriber_id) FROM plans
  UNION ALL SELECT 'plans', 'platform', COUNT(*) - COUNT(platform), COUNT(DISTINCT platform) FROM plans
  UNION ALL SELECT 'plans', 'billing_frequency', COUNT(*) - COUNT(billing_frequency), COUNT(DISTINCT billing_frequency) FROM plans
  UNION ALL SELECT 'page_views', 'user_id', COUNT(*) - COUNT(user_id), COUNT(DISTINCT user_id) FROM page_views
  UNION ALL SELECT 'page_views', 'partition_dt', COUNT(*) - COUNT(partition_dt), COUNT(DISTINCT partition_dt) FROM page_views
  UNION ALL SELECT 'page_views', 'view_dt', COUNT(*) - COUNT(view_dt), COUNT(DISTINCT view_dt) FROM page_views
  UNION ALL SELECT 'page_views', 'view_ts', COUNT(*) - COUNT(view_ts), COUNT(DISTINCT view_ts) FROM page_views
  UNION ALL SELECT 'page_views', 'page_path', COUNT(*) - COUNT(page_path), COUNT(DISTINCT page_path) FROM page_views
  UNION ALL SELECT 'page_views', 'device', COUNT(*) - COUNT(device), COUNT(DISTINCT device) FROM page_views
  UNION ALL SELECT 'snapshots', 'user_id', COUNT(*) - COUNT(user_id), COUNT(DISTINCT user_id) FROM snapshots
  UNION ALL SELECT 'snapshots', 'partition_dt', COUNT(*) - COUNT(partition_dt), COUNT(DISTINCT partition_dt) FROM snapshots
  UNION ALL SELECT 'snapshots', 'save', COUNT(*) - COUNT(save), COUNT(DISTINCT save) FROM snapshots
  UNION ALL SELECT 'snapshots', 'erp', COUNT(*) - COUNT(erp), COUNT(DISTINCT erp) FROM snapshots
  UNION ALL SELECT 'snapshots', 'crossplatform', COUNT(*) - COUNT(crossplatform), COUNT(DISTINCT crossplatform) FROM snapshots
)
SELECT c.table_name, c.column_name, CAST(t.n_rows AS BIGINT) AS n_rows, CAST(c.n_null AS BIGINT) AS n_null,
       CAST(c.n_distinct AS BIGINT) AS n_distinct, CAST(t.repeated_rows AS BIGINT) AS repeated_rows
FROM c JOIN t USING (table_name)
