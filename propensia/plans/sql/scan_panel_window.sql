SELECT customer_id, snapshot_month, segment, total_credit_amt_3m, cc_conversion_next_1m
FROM account_months
WHERE snapshot_month IS NOT NULL AND strftime(snapshot_month, '%Y-%m') BETWEEN '2025-03' AND '2025-06'
