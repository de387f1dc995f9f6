WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
s AS (SELECT DISTINCT * FROM score_log WHERE model_version IN ('ccp-2.3', 'ccp-2.4') AND score IS NOT NULL AND NOT isnan(score)),
one AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY model_version, customer_id, date_trunc('month', snapshot_month)
                                                   ORDER BY scored_at DESC, score_id DESC) AS rn FROM s) WHERE rn = 1),
pairs AS (
  SELECT a.customer_id, a.score AS s_a, b.score AS s_b, p.cc_conversion_next_1m AS y
  FROM one a JOIN one b ON a.customer_id = b.customer_id AND date_trunc('month', a.snapshot_month) = date_trunc('month', b.snapshot_month)
   AND a.model_version = 'ccp-2.3' AND b.model_version = 'ccp-2.4'
  JOIN p ON p.customer_id = a.customer_id AND date_trunc('month', p.snapshot_month) = date_trunc('month', a.snapshot_month)
  WHERE p.cc_conversion_next_1m IN (0, 1)),
l AS (SELECT 'ccp-2.3' AS model_version, s_a AS score, y FROM pairs UNION ALL SELECT 'ccp-2.4', s_b, y FROM pairs),
t AS (SELECT model_version, score, sum(y)::DOUBLE AS pos, (count(*) - sum(y))::DOUBLE AS neg FROM l GROUP BY 1, 2),
c AS (SELECT *, sum(pos) OVER (PARTITION BY model_version ORDER BY score DESC) AS cum_pos,
             sum(neg) OVER (PARTITION BY model_version ORDER BY score DESC) AS cum_neg,
             sum(pos) OVER (PARTITION BY model_version) AS P, sum(neg) OVER (PARTITION BY model_version) AS N FROM t)
SELECT model_version, (max(P) + max(N))::BIGINT AS n,
  sum(neg * (cum_pos - pos + 0.5 * pos)) / (max(P) * max(N)) AS roc_auc,
  sum(pos / P * cum_pos / (cum_pos + cum_neg)) AS pr_auc,
  max(abs((P - cum_pos + pos) / P - (N - cum_neg + neg) / N)) AS ks,
  (SELECT avg(abs(s_a - s_b)) FROM pairs) AS mean_abs_diff
FROM c GROUP BY model_version
