WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
t AS (SELECT CASE WHEN strftime(snapshot_month, '%Y-%m') BETWEEN '2025-01' AND '2025-10' THEN 'train'
                  WHEN strftime(snapshot_month, '%Y-%m') BETWEEN '2025-11' AND '2025-12' THEN 'oot' END AS split, * FROM p)
SELECT split, count(*) AS rows, min(strftime(snapshot_month, '%Y-%m')) AS first_month, max(strftime(snapshot_month, '%Y-%m')) AS last_month,
  round(avg(CASE WHEN cc_conversion_next_1m = 1 THEN 1.0 ELSE 0.0 END), 4) AS pos_ratio
FROM t WHERE split IS NOT NULL GROUP BY split
