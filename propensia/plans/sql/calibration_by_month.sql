WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
s AS (
  SELECT DISTINCT * FROM score_log
  WHERE model_version = 'ccp-2.3' AND strftime(snapshot_month, '%Y-%m') IN ('2025-11', '2025-12')
    AND score IS NOT NULL AND NOT isnan(score)),
j AS (
  SELECT strftime(s.snapshot_month, '%Y-%m') AS month, s.score, p.cc_conversion_next_1m AS y
  FROM s JOIN p ON s.customer_id = p.customer_id
    AND date_trunc('month', s.snapshot_month) = date_trunc('month', p.snapshot_month)
  WHERE p.cc_conversion_next_1m IN (0, 1)),
e AS (
  SELECT month, list_sort(list_distinct(quantile_cont(score, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1]))) AS e
  FROM j GROUP BY month),
b AS (
  SELECT j.*, e.e, greatest(1, len(list_filter(e.e, lambda x: x < j.score))) AS b FROM j JOIN e USING (month))
SELECT month, CAST(row_number() OVER (PARTITION BY month ORDER BY b) AS INTEGER) AS bin,
  e[b] AS lo, coalesce(e[b + 1], e[b]) AS hi, count(*) AS n, avg(score) AS mean_score, avg(y) AS event_rate
FROM b GROUP BY month, e, b
