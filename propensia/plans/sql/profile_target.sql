WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1)
SELECT count(*) AS rows,
  count(*) - count(cc_conversion_next_1m) AS n_null,
  round(100.0 * (count(*) - count(cc_conversion_next_1m)) / count(*), 2) AS null_pct,
  count(DISTINCT cc_conversion_next_1m) AS n_distinct,
  count(DISTINCT cc_conversion_next_1m) = 2 AS is_binary,
  count(*) FILTER (WHERE cc_conversion_next_1m = 0) AS n0,
  count(*) FILTER (WHERE cc_conversion_next_1m = 1) AS n1,
  count(*) FILTER (WHERE cc_conversion_next_1m NOT IN (0, 1)) AS n_other,
  round(count(*) FILTER (WHERE cc_conversion_next_1m = 1)::DOUBLE
        / nullif(count(*) FILTER (WHERE cc_conversion_next_1m IN (0, 1)), 0), 4) AS pos_ratio
FROM p
