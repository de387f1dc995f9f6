WITH t AS (
  SELECT DISTINCT * FROM trial_log),
tp AS (
  SELECT *, oot_metrics[CASE primary_metric WHEN 'PR_AUC' THEN 'pr_auc' WHEN 'ROC_AUC' THEN 'roc_auc' WHEN 'KS' THEN 'ks'
                         WHEN 'F1' THEN 'f1' WHEN 'Recall' THEN 'recall' WHEN 'Precision' THEN 'precision' END] AS primary_value
  FROM t),
r AS (SELECT run_id, round, count(*) AS trials, max(primary_value) AS best FROM tp GROUP BY run_id, round),
b AS (SELECT run_id, round, algorithm, row_number() OVER (PARTITION BY run_id, round ORDER BY primary_value DESC NULLS LAST, trial_id) AS rn,
             primary_value FROM tp),
i AS (SELECT r.*, best - max(best) OVER (PARTITION BY run_id ORDER BY round ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS improvement FROM r)
SELECT i.run_id, i.round, i.trials, i.best, i.improvement, coalesce(i.improvement >= 0.005, false) AS "continue",
  CASE WHEN b.primary_value IS NOT NULL THEN b.algorithm END AS best_algorithm
FROM i JOIN b ON i.run_id = b.run_id AND i.round = b.round AND b.rn = 1
