WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
rows AS (SELECT * FROM p),
nl AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('customer_id', 'snapshot_month', 'segment', 'branch_code', 'ref_code',
                                               'source_system', 'cc_conversion_next_1m', 'loaded_at'))::DOUBLE FROM rows)
  ON COLUMNS(*) INTO NAME feature VALUE v),
q AS (SELECT feature, count(DISTINCT v) AS nd, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3,
        quantile_cont(v, 0.01) AS w1, quantile_cont(v, 0.99) AS w99 FROM nl GROUP BY feature)
SELECT feature AS "column",
  CASE WHEN nd > 10 AND q3 - q1 > 0 THEN q1 - 1.5 * (q3 - q1) END AS iqr_lo,
  CASE WHEN nd > 10 AND q3 - q1 > 0 THEN q3 + 1.5 * (q3 - q1) END AS iqr_hi,
  w1 AS win_lo, w99 AS win_hi
FROM q
