SELECT CAST(date_diff('day', view_dt, partition_dt) AS INTEGER) AS lag_days, COUNT(*) AS n_rows,
       COUNT(*) / (SELECT COUNT(*) FROM page_views) AS share
FROM page_views GROUP BY 1
