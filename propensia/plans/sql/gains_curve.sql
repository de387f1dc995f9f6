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
  SELECT s.customer_id, strftime(s.snapshot_month, '%Y-%m') AS month, s.score, p.cc_conversion_next_1m AS y
  FROM s JOIN p ON s.customer_id = p.customer_id
   AND date_trunc('month', s.snapshot_month) = date_trunc('month', p.snapshot_month)
  WHERE p.cc_conversion_next_1m IN (0, 1)),
o AS (SELECT y, row_number() OVER (ORDER BY score DESC, customer_id, month) - 1 AS i, count(*) OVER () AS n FROM j),
d AS (SELECT ((10 * (i + 1) + n - 1) // n)::INTEGER AS decile, count(*) AS n, sum(y) AS positives FROM o GROUP BY 1),
all_d AS (SELECT range::INTEGER AS decile FROM range(1, 11)),
f AS (SELECT all_d.decile, coalesce(d.n, 0) AS n, coalesce(d.positives, 0) AS positives FROM all_d LEFT JOIN d USING (decile))
SELECT decile, sum(n) OVER (ORDER BY decile) / sum(n) OVER () AS cum_population,
  (sum(positives) OVER (ORDER BY decile))::BIGINT AS cum_positives,
  sum(positives) OVER (ORDER BY decile) / greatest(sum(positives) OVER (), 1) AS cum_gain
FROM f
