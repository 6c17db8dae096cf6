-- with: cohort
, people AS (
  SELECT *, CASE WHEN start_dt <= DATE '2022-02-28' THEN 'train' WHEN start_dt <= DATE '2022-04-13' THEN 'validation' ELSE 'score' END AS period,
         EXISTS (SELECT 1 FROM snapshots s WHERE s.user_id = members0.user_id AND s.partition_dt = start_dt + 28) AS snapped
  FROM members0 WHERE user_id IS NOT NULL AND start_dt + 27 <= (SELECT max(partition_dt) FROM page_views)
), choices AS (
  SELECT * FROM (SELECT unnest(['mixed', 'view', 'arrival']) AS clock) CROSS JOIN (SELECT unnest(['uneven', 'even']) AS weeks)
    CROSS JOIN (SELECT unnest(['visitors', 'all']) AS population) CROSS JOIN (SELECT unnest(['required', 'ignored']) AS snapshot)
    CROSS JOIN (SELECT unnest(['train', 'validation', 'score']) AS period)
), seen AS (
  SELECT p.*, c.clock, c.weeks, CASE WHEN c.clock = 'view' THEN v.view_dt ELSE v.partition_dt END - p.start_dt AS inside,
         CASE WHEN c.clock = 'arrival' THEN v.partition_dt ELSE v.view_dt END - p.start_dt AS d
  FROM people p CROSS JOIN (SELECT DISTINCT clock, weeks FROM choices) c
  JOIN page_views v ON v.user_id = CAST(p.user_id AS VARCHAR)
), counted AS (
  SELECT entitlement, billing_frequency, user_id, start_dt, clock, weeks,
         COUNT(DISTINCT CASE WHEN weeks = 'even' THEN floor(d / 7.0) + 1 WHEN ceil(d / 7.0) = 0 THEN 1 ELSE ceil(d / 7.0) END) AS n
  FROM seen WHERE inside BETWEEN 0 AND 27 GROUP BY ALL
), rates AS (
  SELECT c.period, c.clock, c.weeks, c.population, c.snapshot, COUNT(p.start_dt) FILTER (c.population = 'all' OR k.n IS NOT NULL) AS members,
         COUNT(*) FILTER (k.n = 4) AS activated
  FROM choices c LEFT JOIN people p ON p.period = c.period AND (p.snapped OR c.snapshot = 'ignored')
  LEFT JOIN counted k ON k.clock = c.clock AND k.weeks = c.weeks AND k.user_id = p.user_id AND k.start_dt = p.start_dt
   AND k.entitlement = p.entitlement AND k.billing_frequency IS NOT DISTINCT FROM p.billing_frequency
  GROUP BY ALL
)
SELECT r.period, r.clock, r.weeks, r.population, r.snapshot, r.members, r.activated, r.activated / NULLIF(r.members, 0) AS rate,
       (r.activated / NULLIF(r.members, 0) - o.activated / NULLIF(o.members, 0)) * 100 AS diff_points
FROM rates r JOIN rates o ON o.period = r.period AND o.clock = 'mixed' AND o.weeks = 'uneven' AND o.population = 'visitors' AND o.snapshot = 'required'
