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
  SELECT coalesce(upper(regexp_replace(p.segment, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), 'UNKNOWN') AS segment,
         s.score, p.cc_conversion_next_1m AS y
  FROM s JOIN p ON s.customer_id = p.customer_id
   AND date_trunc('month', s.snapshot_month) = date_trunc('month', p.snapshot_month)
  WHERE p.cc_conversion_next_1m IN (0, 1)),
r AS (SELECT *, rank() OVER (PARTITION BY segment ORDER BY score) AS lo_rank,
             count(*) OVER (PARTITION BY segment, score) AS ties FROM j)
SELECT segment, count(*) AS n, sum(y) AS positives, avg(score) AS mean_score, sum(y)::DOUBLE / count(*) AS pos_rate,
  CASE WHEN sum(y) > 0 AND sum(y) < count(*) THEN
    (sum(CASE WHEN y = 1 THEN lo_rank + (ties - 1) / 2.0 END) - sum(y) * (sum(y) + 1) / 2.0) / (sum(y) * (count(*) - sum(y)))
  END AS roc_auc
FROM r GROUP BY segment
