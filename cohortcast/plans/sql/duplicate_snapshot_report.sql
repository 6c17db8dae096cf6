WITH g AS (
  SELECT user_id, partition_dt, COUNT(*) AS n_rows FROM snapshots GROUP BY 1, 2 HAVING COUNT(*) > 1
), v AS (
  SELECT user_id, partition_dt, COUNT(*) AS n_versions
  FROM (SELECT DISTINCT user_id, partition_dt, save, erp, crossplatform FROM snapshots) GROUP BY 1, 2
)
SELECT g.user_id, g.partition_dt, g.n_rows, v.n_versions, v.n_versions > 1 AS conflicting
FROM g JOIN v USING (user_id, partition_dt)
