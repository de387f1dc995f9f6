WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
c AS (SELECT branch_code AS level, count(*) AS n FROM p WHERE branch_code IS NOT NULL GROUP BY 1),
k AS (SELECT level, row_number() OVER (ORDER BY n DESC, level) AS r FROM c QUALIFY r <= 20),
names AS (SELECT list(level ORDER BY r) || ['_other_'] AS names FROM k),
lv AS (SELECT customer_id, snapshot_month, CASE WHEN branch_code IN (SELECT level FROM k) THEN branch_code ELSE '_other_' END AS level FROM p)
SELECT customer_id, snapshot_month, level, list_transform(names, lambda x: (x = level)::INTEGER) AS indicators FROM lv, names
