WITH t AS (
  SELECT DISTINCT * FROM trial_log),
tp AS (
  SELECT *, oot_metrics[CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
                         WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END] AS primary_value
  FROM t),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY primary_value DESC NULLS LAST, round, trial_id) AS rn FROM tp) WHERE rn = 1),
k AS (SELECT run_id, oot_metrics AS m, primary_value AS pv,
        CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
             WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END AS key FROM best),
e AS (SELECT *, m IS NULL OR cardinality(m) = 0 AS empty, list_contains(map_keys(m), key) AS has_key FROM k),
rules AS (
  SELECT run_id, 'no_oot_metrics' AS rule, 'FAIL' AS level FROM e WHERE empty
  UNION ALL SELECT run_id, 'primary_metric_missing', 'WARN' FROM e WHERE NOT empty AND NOT coalesce(has_key, false)
  UNION ALL SELECT run_id, 'primary_metric_zero', 'FAIL' FROM e WHERE NOT empty AND has_key AND (pv = 0 OR isnan(pv))
  UNION ALL SELECT run_id, 'auc_below_random', 'FAIL' FROM e WHERE NOT empty AND m['roc_auc'] < 0.5
  UNION ALL SELECT run_id, 'auc_too_perfect', 'WARN' FROM e WHERE NOT empty AND (m['roc_auc'] >= 0.999 OR m['pr_auc'] >= 0.999)
  UNION ALL SELECT run_id, 'prf_all_zero', 'WARN' FROM e WHERE NOT empty AND coalesce(m['precision'], 0) = 0
                                                      AND coalesce(m['recall'], 0) = 0 AND coalesce(m['f1'], 0) = 0),
allr AS (SELECT * FROM rules UNION ALL SELECT run_id, 'all_clear', 'OK' FROM e WHERE run_id NOT IN (SELECT run_id FROM rules))
SELECT run_id, rule, level,
  CASE WHEN bool_or(level = 'FAIL') OVER (PARTITION BY run_id) THEN 'RED'
       WHEN bool_or(level = 'WARN') OVER (PARTITION BY run_id) THEN 'AMBER' ELSE 'GREEN' END AS verdict
FROM allr
