-- with: cohort
, miss AS (
  SELECT * FROM mweeks m WHERE NOT EXISTS (
    SELECT 1 FROM snapshots s WHERE s.user_id = m.user_id AND s.partition_dt = m.start_dt + 28)
)
SELECT m.entitlement, m.platform, m.billing_frequency, m.user_id, m.start_dt,
       CAST(MIN(abs(date_diff('day', m.start_dt + 28, s.partition_dt))) AS INTEGER) AS nearest_gap
FROM miss m LEFT JOIN snapshots s ON s.user_id = m.user_id
GROUP BY ALL
