SELECT * EXCLUDE (_rn) REPLACE (date_trunc('month', snapshot_month)::DATE AS snapshot_month) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY customer_id, date_trunc('month', snapshot_month) ORDER BY loaded_at DESC, ref_code DESC) AS _rn
  FROM account_months WHERE snapshot_month IS NOT NULL)
WHERE _rn = 1
