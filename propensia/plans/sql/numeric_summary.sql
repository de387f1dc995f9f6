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
  ON COLUMNS(*) INTO NAME feature VALUE v)
SELECT feature AS "column", count(v) AS n, round(avg(v), 2) AS mean, round(stddev_samp(v), 2) AS std,
  round(min(v), 2) AS min, round(max(v), 2) AS max
FROM nl GROUP BY feature
