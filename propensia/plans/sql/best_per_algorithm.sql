WITH t AS (
  SELECT DISTINCT * FROM trial_log),
tp AS (
  SELECT *, oot_metrics[CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
                         WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END] AS primary_value
  FROM t)
SELECT run_id, algorithm, count(*) AS trials, count(*) FILTER (WHERE cv_score IS NULL) AS failed,
  max(primary_value) AS best_primary, max(cv_score) AS best_cv
FROM tp GROUP BY run_id, algorithm
