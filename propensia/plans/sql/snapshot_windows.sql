WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
m AS (SELECT DISTINCT strftime(snapshot_month, '%Y-%m') AS month FROM p),
r AS (SELECT month, row_number() OVER (ORDER BY month) AS position, count(*) OVER () AS n FROM m)
SELECT month, position::INTEGER AS position,
  CASE WHEN position > n - (CASE WHEN n >= 6 THEN 2 ELSE 1 END) THEN 'oot' ELSE 'train' END AS window,
  (CASE WHEN n >= 4 THEN 3 ELSE greatest(1, n - (CASE WHEN n >= 6 THEN 2 ELSE 1 END)) END)::INTEGER AS observation_months
FROM r
