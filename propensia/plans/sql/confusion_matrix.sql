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
t AS (SELECT score, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM j GROUP BY score),
c AS (
  SELECT score, pos, neg,
    sum(pos) OVER (ORDER BY score DESC) AS cum_pos, sum(neg) OVER (ORDER BY score DESC) AS cum_neg,
    sum(pos) OVER () AS P, sum(neg) OVER () AS N
  FROM t),
m AS (SELECT *, cum_pos / (cum_pos + cum_neg) AS prec, CASE WHEN P > 0 THEN cum_pos / P END AS rec FROM c),
f AS (SELECT score AS t FROM m
      ORDER BY 2 * coalesce(prec, 0) * coalesce(rec, 0) / (coalesce(prec, 0) + coalesce(rec, 0) + 1e-9) DESC, score ASC LIMIT 1),
k AS (SELECT y AS actual, CASE WHEN score >= (SELECT t FROM f) THEN 1 ELSE 0 END AS predicted FROM j),
cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) v(actual, predicted)),
cc AS (SELECT cells.actual, cells.predicted, count(k.actual) AS count FROM cells LEFT JOIN k USING (actual, predicted) GROUP BY 1, 2)
SELECT actual, predicted, count, sum(CASE WHEN actual = predicted THEN count ELSE 0 END) OVER () / sum(count) OVER () AS accuracy FROM cc
