WITH u AS (
  SELECT user_id, COUNT(*) AS n_views, COUNT(DISTINCT view_dt) AS active_days
  FROM page_views WHERE user_id IS NOT NULL GROUP BY user_id
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY n_views DESC, user_id ASC) AS INTEGER) AS rank, * FROM u
)
SELECT rank, user_id, n_views, active_days, n_views / (SELECT COUNT(*) FROM page_views) AS share
FROM r WHERE rank <= 100
