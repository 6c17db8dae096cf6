-- with: cohort
SELECT k.user_id, k.start_dt, s.save, s.erp, s.crossplatform,
       CAST(CASE WHEN s.save >= 1 THEN 1 ELSE 0 END AS INTEGER) AS save_flag,
       CAST(CASE WHEN s.erp >= 1 THEN 1 ELSE 0 END AS INTEGER) AS erp_flag
FROM (SELECT DISTINCT user_id, start_dt FROM pairs) k
JOIN snapshots s ON s.user_id = k.user_id AND s.partition_dt = k.start_dt + 28
