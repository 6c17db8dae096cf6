-- with: cohort
, spans AS (
  SELECT m.*, CASE WHEN m.active_weeks = 4 THEN 1 ELSE 0 END AS activated, s.span
  FROM mweeks m CROSS JOIN (SELECT CAST(unnest(range(1, 60)) AS INTEGER) AS span) s
  WHERE m.start_dt + 28 * s.span + 27 <= (SELECT max(view_dt) FROM page_views)
)
SELECT activated, span, COUNT(*) AS members, CAST(SUM(CAST(r AS INTEGER)) AS BIGINT) AS returned, SUM(CAST(r AS INTEGER)) / COUNT(*) AS share
FROM (
  SELECT activated, span, EXISTS (
    SELECT 1 FROM page_views v WHERE v.user_id = CAST(spans.user_id AS VARCHAR)
      AND v.view_dt BETWEEN spans.start_dt + 28 * spans.span AND spans.start_dt + 28 * spans.span + 27) AS r
  FROM spans)
GROUP BY activated, span
