WITH t AS (
  SELECT DISTINCT * FROM trial_log),
tp AS (
  SELECT *, oot_metrics[CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
                         WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END] AS primary_value
  FROM t)
SELECT run_id,
  row_number() OVER (PARTITION BY run_id ORDER BY primary_value DESC NULLS LAST, round, trial_id)::INTEGER AS rank,
  round, trial_id, algorithm, primary_metric, round(cv_score, 5) AS cv_score,
  round(oot_metrics['roc_auc'], 5) AS oot_roc_auc, round(oot_metrics['pr_auc'], 5) AS oot_pr_auc, round(oot_metrics['ks'], 5) AS oot_ks,
  round(oot_metrics['gini'], 5) AS oot_gini, round(oot_metrics['precision'], 5) AS oot_precision,
  round(oot_metrics['recall'], 5) AS oot_recall, round(oot_metrics['f1'], 5) AS oot_f1
FROM tp
