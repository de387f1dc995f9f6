WITH t AS (
  SELECT DISTINCT * FROM trial_log),
tp AS (
  SELECT *, oot_metrics[CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
                         WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END] AS primary_value
  FROM t),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id, algorithm, cv_score ORDER BY primary_value DESC NULLS LAST, round, trial_id) AS rn,
             count(*) OVER (PARTITION BY run_id, algorithm, cv_score) AS n_dupes FROM tp)
SELECT run_id, algorithm, cv_score, round, trial_id, primary_value, n_dupes FROM r WHERE rn = 1
