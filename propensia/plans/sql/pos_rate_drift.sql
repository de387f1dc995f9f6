WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
r AS (SELECT strftime(snapshot_month, '%Y-%m') AS month,
        round(count(*) FILTER (WHERE cc_conversion_next_1m = 1)::DOUBLE / count(*), 4) AS pos_rate FROM p GROUP BY 1),
m AS (SELECT median(pos_rate) AS median, count(*) AS k FROM r)
SELECT month, pos_rate, median,
  coalesce(k >= 2 AND median > 0 AND abs(pos_rate - median) / median > 0.5 AND abs(pos_rate - median) > 0.01, false) AS flagged
FROM r, m
