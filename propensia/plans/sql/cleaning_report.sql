WITH r AS (SELECT * FROM account_months
           WHERE snapshot_month IS NOT NULL AND strftime(snapshot_month, '%Y-%m') BETWEEN '2025-01' AND '2025-10'),
d AS (SELECT DISTINCT * FROM r),
rv AS (SELECT COLUMNS(*)::VARCHAR FROM r),
dv AS (SELECT COLUMNS(*)::VARCHAR FROM d),
nb AS (FROM rv UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*)))),
na AS (FROM dv UNPIVOT INCLUDE NULLS (v FOR c IN (COLUMNS(*))))
SELECT 'before' AS stage, (SELECT count(*) FROM r) AS rows, (SELECT count(*) FROM nb WHERE v IS NULL) AS null_cells,
  (SELECT count(*) FROM r) - (SELECT count(*) FROM d) AS duplicate_rows
UNION ALL
SELECT 'after', (SELECT count(*) FROM d), (SELECT count(*) FROM na WHERE v IS NULL), 0
