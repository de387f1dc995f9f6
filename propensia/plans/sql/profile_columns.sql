WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
rows AS (SELECT * FROM p),
alw AS (SELECT COLUMNS(lambda c: c NOT IN ('customer_id', 'snapshot_month', 'cc_conversion_next_1m', 'loaded_at'))::VARCHAR FROM rows),
al AS (FROM alw UNPIVOT INCLUDE NULLS (v FOR feature IN (COLUMNS(*)))),
n AS (SELECT count(*) AS total FROM p)
SELECT feature AS "column",
  CASE WHEN feature IN ('segment', 'branch_code', 'ref_code', 'source_system') THEN 'categorical' ELSE 'numeric' END AS kind,
  count(*) FILTER (WHERE v IS NULL) AS n_null, count(*) FILTER (WHERE v IS NULL) / max(total) AS null_share,
  count(DISTINCT v) AS n_distinct, count(DISTINCT v) <= 1 AS is_constant,
  feature IN ('segment', 'branch_code', 'ref_code', 'source_system') AND count(DISTINCT v) > 50 AS is_high_card
FROM al, n GROUP BY feature
