WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
rows AS (SELECT * FROM p WHERE strftime(snapshot_month, '%Y-%m') BETWEEN '2025-01' AND '2025-10'),
alw AS (SELECT COLUMNS(lambda c: c NOT IN ('customer_id', 'snapshot_month', 'cc_conversion_next_1m', 'loaded_at'))::VARCHAR FROM rows),
al AS (FROM alw UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))),
dropped AS (SELECT feature FROM al GROUP BY feature HAVING count(*) FILTER (WHERE v IS NULL) / count(*) > 0.70),
nl AS (
  UNPIVOT (SELECT COLUMNS(lambda c: c NOT IN ('customer_id', 'snapshot_month', 'segment', 'branch_code', 'ref_code',
                                               'source_system', 'cc_conversion_next_1m', 'loaded_at'))::DOUBLE FROM rows)
  ON COLUMNS(*) INTO NAME feature VALUE v),
q AS (SELECT feature, count(DISTINCT v) AS nd, quantile_cont(v, 0.01) AS lo, quantile_cont(v, 0.99) AS hi FROM nl
      WHERE feature NOT IN (SELECT feature FROM dropped) GROUP BY feature)
SELECT feature AS "column", lo, hi FROM q WHERE nd > 10 AND hi > lo
