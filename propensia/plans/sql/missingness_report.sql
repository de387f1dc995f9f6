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
s AS (SELECT feature, round(100.0 * count(*) FILTER (WHERE v IS NULL) / count(*), 2) AS null_pct FROM al GROUP BY feature),
r AS (SELECT *, row_number() OVER (ORDER BY null_pct DESC, feature) AS rank, count(*) FILTER (WHERE null_pct > 50) OVER () AS n_over_50 FROM s)
SELECT rank::INTEGER AS rank, feature AS "column", null_pct, n_over_50 FROM r WHERE rank <= 10
