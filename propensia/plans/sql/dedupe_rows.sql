SELECT DISTINCT * FROM account_months
WHERE snapshot_month IS NOT NULL AND strftime(snapshot_month, '%Y-%m') BETWEEN '2025-01' AND '2025-10'
