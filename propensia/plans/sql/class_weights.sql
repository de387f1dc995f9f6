WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
l AS (SELECT cc_conversion_next_1m AS y FROM p
      WHERE cc_conversion_next_1m IN (0, 1) AND strftime(snapshot_month, '%Y-%m') BETWEEN '2025-01' AND '2025-10'),
t AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 1) AS pos FROM l)
SELECT y, count(*) AS n_c, max(n)::DOUBLE / (2 * count(*)) AS weight, round(max(pos)::DOUBLE / max(n), 4) < 0.40 AS applied
FROM l, t GROUP BY y
