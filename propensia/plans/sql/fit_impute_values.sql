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
num AS (SELECT feature, quantile_cont(v, 0.5) AS med FROM nl GROUP BY feature),
cats AS (SELECT feature, v, count(*) AS c FROM al WHERE v IS NOT NULL AND feature IN ('segment', 'branch_code', 'ref_code', 'source_system') GROUP BY 1, 2),
modes AS (SELECT feature, v FROM (SELECT *, row_number() OVER (PARTITION BY feature ORDER BY c DESC, v) AS rn FROM cats) WHERE rn = 1),
feats AS (SELECT DISTINCT feature FROM al WHERE feature NOT IN (SELECT feature FROM dropped))
SELECT f.feature AS "column",
  CASE WHEN f.feature IN ('segment', 'branch_code', 'ref_code', 'source_system') THEN 'categorical' ELSE 'numeric' END AS kind,
  CASE WHEN f.feature NOT IN ('segment', 'branch_code', 'ref_code', 'source_system') THEN coalesce(num.med, 0.0) END AS num_fill,
  CASE WHEN f.feature IN ('segment', 'branch_code', 'ref_code', 'source_system') THEN coalesce(modes.v, '_missing_') END AS text_fill
FROM feats f LEFT JOIN num USING (feature) LEFT JOIN modes USING (feature)
