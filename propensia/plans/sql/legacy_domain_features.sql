WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1)
SELECT customer_id, snapshot_month,
  list_stddev_samp(list_filter([total_credit_amt_1m, total_credit_amt_3m, total_credit_amt_6m, salary_credit_amt_1m,
     salary_credit_months_3m::DOUBLE, upi_credit_amt_1m, neft_rtgs_credit_amt_1m, other_credit_amt_1m], lambda x: x IS NOT NULL)) AS credit_volatility,
  (coalesce(txn_count_1m > 0, false)::INTEGER + coalesce(txn_count_3m > 0, false)::INTEGER + coalesce(txn_count_6m > 0, false)::INTEGER) AS active_months
FROM p
