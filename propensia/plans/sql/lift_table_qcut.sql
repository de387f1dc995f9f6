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
o AS (SELECT y, score, row_number() OVER (ORDER BY score, customer_id, month) AS r, count(*) OVER () AS n FROM j),
b AS (SELECT *, 11 - CASE WHEN n <= 1 THEN 1 ELSE greatest(ceil(10.0 * (r - 1) / (n - 1)), 1) END AS decile FROM o),
d AS (SELECT decile::INTEGER AS decile, count(*) AS n, sum(y) AS positives, avg(score) AS avg_score FROM b GROUP BY 1)
SELECT decile, n, positives, round(avg_score, 4) AS avg_score, round(positives::DOUBLE / n, 4) AS response_rate,
  round((positives::DOUBLE / n) / greatest(sum(positives) OVER () / sum(n) OVER (), 1e-9), 4) AS lift,
  (sum(positives) OVER (ORDER BY decile))::BIGINT AS cum_positives,
  round(sum(positives) OVER (ORDER BY decile) / sum(positives) OVER (), 4) AS cum_capture_rate
FROM d
