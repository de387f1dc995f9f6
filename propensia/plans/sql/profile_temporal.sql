WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1)
SELECT strftime(snapshot_month, '%Y-%m') AS month, count(*) AS rows,
  count(*) FILTER (WHERE cc_conversion_next_1m = 1) AS positives,
  round(count(*) FILTER (WHERE cc_conversion_next_1m = 1)::DOUBLE / count(*), 4) AS pos_rate,
  min(snapshot_month) AS first_date, max(snapshot_month) AS last_date
FROM p GROUP BY 1
