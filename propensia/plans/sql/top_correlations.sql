WITH p AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY customer_id, date_trunc('month', snapshot_month)
      ORDER BY loaded_at DESC, ref_code DESC) AS _rn
    FROM account_months WHERE snapshot_month IS NOT NULL)
  WHERE _rn = 1),
rows AS (SELECT * FROM p WHERE cc_conversion_next_1m IN (0, 1)),
lab AS (SELECT row_number() OVER () AS rid, * FROM rows),
nl AS (
  UNPIVOT (SELECT rid, cc_conversion_next_1m, COLUMNS(lambda c: c NOT IN ('rid', 'customer_id', 'snapshot_month', 'segment', 'branch_code', 'ref_code',
                                               'source_system', 'cc_conversion_next_1m', 'loaded_at'))::DOUBLE FROM lab)
  ON COLUMNS(lambda c: c NOT IN ('rid', 'cc_conversion_next_1m')) INTO NAME feature VALUE v),
c AS (SELECT feature, corr(v, cc_conversion_next_1m::DOUBLE) AS corr FROM nl GROUP BY feature),
r AS (SELECT *, abs(corr) AS abs_corr, row_number() OVER (ORDER BY abs(corr) DESC, feature) AS rank FROM c WHERE corr IS NOT NULL AND NOT isnan(corr))
SELECT rank::INTEGER AS rank, feature AS "column", corr, abs_corr FROM r WHERE rank <= 15
