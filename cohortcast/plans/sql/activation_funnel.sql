-- with: cohort
, subs AS (
  SELECT CAST(timezone('America/New_York', start_ts) AS DATE) AS start_dt, COUNT(*) AS product_subs
  FROM subscriptions WHERE entitlement IN ('ck', 'ada') AND start_ts IS NOT NULL GROUP BY 1
), pr AS (SELECT start_dt, COUNT(*) AS n FROM pairs GROUP BY 1),
mw AS (SELECT start_dt, COUNT(*) AS n FROM mweeks GROUP BY 1),
ac AS (SELECT start_dt, COUNT(*) AS n, SUM(activated) AS a FROM act GROUP BY 1)
SELECT s.start_dt, s.product_subs,
       CAST(COALESCE(pr.n, 0) AS BIGINT) AS ios_pairs, CAST(COALESCE(mw.n, 0) AS BIGINT) AS members,
       CAST(COALESCE(ac.n, 0) AS BIGINT) AS with_snapshot, CAST(COALESCE(ac.a, 0) AS BIGINT) AS activated
FROM subs s LEFT JOIN pr USING (start_dt) LEFT JOIN mw USING (start_dt) LEFT JOIN ac USING (start_dt)
WHERE s.start_dt >= DATE '2020-03-16'
