SELECT partition_dt, COUNT(*) AS n_rows, CAST(COUNT(*) - COUNT(user_id) AS BIGINT) AS n_null_user,
       COUNT(DISTINCT user_id) AS n_distinct_user
FROM page_views GROUP BY partition_dt
