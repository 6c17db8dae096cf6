-- with: cohort
, marked AS (SELECT date_trunc('month', start_dt)::DATE AS month, entitlement, COALESCE(billing_frequency = 'monthly', FALSE) AS monthly, activated FROM act
), months AS (SELECT month, COUNT(*) AS n, avg(activated) AS rate, lag(month) OVER (ORDER BY month) AS earlier FROM marked GROUP BY month
), cells AS (SELECT month, entitlement, monthly, COUNT(*) AS n, avg(activated) AS rate FROM marked GROUP BY ALL
), both_months AS (
  SELECT m.month, s.entitlement, s.monthly, COALESCE(c.n, 0) AS n, COALESCE(c.n, 0) / m.n AS s1, COALESCE(p.n, 0) / e.n AS s0, c.rate,
         COALESCE(c.rate, p.rate) AS r1, COALESCE(p.rate, c.rate) AS r0, (m.rate + e.rate) / 2 AS overall
  FROM months m JOIN months e ON e.month = m.earlier
  JOIN (SELECT DISTINCT entitlement, monthly FROM cells) s ON TRUE
  LEFT JOIN cells c ON c.month = m.month AND c.entitlement = s.entitlement AND c.monthly = s.monthly
  LEFT JOIN cells p ON p.month = m.earlier AND p.entitlement = s.entitlement AND p.monthly = s.monthly
  WHERE c.n IS NOT NULL OR p.n IS NOT NULL
)
SELECT month, entitlement, monthly, n AS members, s1 AS share, rate,
       (r1 - r0) * (s1 + s0) / 2 * 100 AS rate_points, (s1 - s0) * ((r1 + r0) / 2 - overall) * 100 AS mix_points
FROM both_months
