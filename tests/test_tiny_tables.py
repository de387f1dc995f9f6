"""Every cheap query runs on the smallest tables (399 panel rows), where zero
variances, empty bins and single-class groups are common."""

import pytest

from propensia.plans import cleaning, curation, evaluation, monitoring, profiling, scorecard, trials, usage

QUERIES = [
    profiling.profile_target, profiling.profile_temporal, profiling.profile_columns, profiling.approx_column_profile,
    profiling.missingness_report, profiling.numeric_summary, profiling.top_correlations, profiling.hist_by_class,
    profiling.pos_rate_drift, profiling.imbalance_info, cleaning.fit_outlier_bounds, cleaning.fit_impute_values,
    cleaning.smart_impute, cleaning.legacy_outlier_caps, cleaning.approx_outlier_bounds,
    
    scorecard.safe_bin_edges, scorecard.iv_table, scorecard.woe_map, scorecard.woe_transform, scorecard.woe_trend,
    scorecard.monthly_iv_stability, scorecard.psi_table, scorecard.monthly_feature_stability, scorecard.csi_table,
    evaluation.oot_metrics, evaluation.lift_table, evaluation.lift_table_qcut, evaluation.calibration_table,
    evaluation.threshold_table, evaluation.confusion_matrix, evaluation.metrics_by_segment, evaluation.rank_breaks,
    monitoring.score_psi, monitoring.monitor_scores, monitoring.champion_challenger, monitoring.segment_score_psi,
    trials.leaderboard, trials.search_log, trials.run_findings, usage.usage_rollup, usage.prompt_cache_split,
    curation.sample_panel_rows, curation.panel_fingerprint, curation.split_by_date, curation.cleaning_report,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda f: f.__name__)
def test_runs_on_smallest_tables(spark, data_root, query):
    query(spark, f"{data_root}/sf0.001").collect()
