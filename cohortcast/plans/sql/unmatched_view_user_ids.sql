SELECT CASE WHEN user_id IS NULL THEN 'null'
            WHEN regexp_full_match(user_id, '0|[1-9][0-9]*') THEN 'decimal' ELSE 'other' END AS kind,
       COUNT(*) AS n_rows, COUNT(DISTINCT user_id) AS n_distinct
FROM page_views GROUP BY 1
