WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
a AS (SELECT count(*) FILTER (WHERE cc_conversion_next_1m = 1) AS pos, count(*) FILTER (WHERE cc_conversion_next_1m = 0) AS neg FROM p),
b AS (SELECT *, round(pos::DOUBLE / nullif(pos + neg, 0), 4) AS ratio FROM a)
SELECT pos, neg, ratio,
  CASE WHEN ratio IS NULL THEN 'unknown' WHEN ratio >= 0.40 THEN 'balanced' WHEN ratio >= 0.20 THEN 'mild'
       WHEN ratio >= 0.05 THEN 'moderate' WHEN ratio >= 0.01 THEN 'severe' ELSE 'extreme' END AS tier,
  neg::DOUBLE / greatest(pos, 1) AS scale_pos_weight
FROM b
