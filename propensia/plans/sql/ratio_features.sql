WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1)
SELECT customer_id, snapshot_month,
  CASE WHEN total_credit_amt_6m <> 0 THEN total_credit_amt_3m / total_credit_amt_6m END AS credit_velocity_3m_6m,
  CASE WHEN total_debit_amt_6m <> 0 THEN total_debit_amt_3m / total_debit_amt_6m END AS debit_velocity_3m_6m,
  CASE WHEN total_debit_amt_3m <> 0 THEN total_credit_amt_3m / total_debit_amt_3m END AS credit_debit_ratio_3m,
  CASE WHEN txn_count_3m <> 0 THEN bounce_count_3m::DOUBLE / txn_count_3m END AS bounce_rate_3m
FROM p
