WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
t AS (SELECT CASE WHEN snapshot_month::TIMESTAMP <= TIMESTAMP '2025-10-31 00:00:00' THEN 'train'
                  WHEN snapshot_month::TIMESTAMP >= TIMESTAMP '2025-11-01 00:00:00' THEN 'oot' ELSE 'neither' END AS side,
             snapshot_month FROM p),
sides AS (SELECT * FROM (VALUES ('train'), ('oot'), ('neither')) v(side))
SELECT sides.side, count(t.side) AS rows, min(t.snapshot_month) AS min_date, max(t.snapshot_month) AS max_date
FROM sides LEFT JOIN t ON sides.side = t.side GROUP BY sides.side
