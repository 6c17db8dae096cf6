-- with: cohort
, reads AS (
  SELECT DISTINCT m.*, split_part(v.page_path, '?', 1) AS page
  FROM mweeks m JOIN page_views v ON v.user_id = CAST(m.user_id AS VARCHAR)
   AND v.partition_dt BETWEEN m.start_dt AND m.start_dt + 6 AND v.page_path IS NOT NULL
), readers AS (SELECT DISTINCT * EXCLUDE (page) FROM reads)
SELECT page, COUNT(*) AS readers, COUNT(*) FILTER (active_weeks = 4) AS activated,
       COUNT(*) FILTER (active_weeks = 4) / COUNT(*) AS reader_rate,
       ((SELECT COUNT(*) FROM readers WHERE active_weeks = 4) - COUNT(*) FILTER (active_weeks = 4))
         / NULLIF((SELECT COUNT(*) FROM readers) - COUNT(*), 0) AS other_rate
FROM reads GROUP BY page
