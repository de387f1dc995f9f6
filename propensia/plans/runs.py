"""Modelling runs kept as one folder each, read back as one table and compared."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators.ordering import earlier_max
from propensia.plans import tables
from propensia.plans.trials import distinct_trials, ranked_trials
from propensia.plans.usage import cost_by_run_model, distinct_calls, priced_calls
from propensia.session import scratch_path


def archive_runs(trials: DataFrame, calls: DataFrame, base: str) -> DataFrame:
    """Add the distinct trials and advisor calls of each run to its folder ``base``/run=<id>.

    A record holds either a ``trial`` or a ``call``. Returns the records of all runs.
    """
    trial = distinct_trials(trials).select("run_id", F.struct(*trials.columns).alias("trial"))
    call = distinct_calls(calls).select("run_id", F.struct(*calls.columns).alias("call"))
    records = trial.unionByName(call, allowMissingColumns=True)
    records.withColumn("run", F.col("run_id")).hint("rebalance", "run").write.mode("append").partitionBy("run").parquet(base)
    return records.sparkSession.read.schema(f"{_columns(records)}, run string").parquet(base)


def _columns(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def of_runs(records: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Records of some runs; no other run's folder is opened."""
    return records.where(F.col("run").isin(list(run_ids)))


def run_comparison(records: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per run: its best trial, the gain over all earlier runs with the same metric, effort and cost.

    Run ids begin with the start time, so text order is the order of the runs.
    """
    trials = ranked_trials(distinct_trials(records.where(F.col("trial").isNotNull()).select("trial.*")))
    best = F.col("rank") == 1
    per_run = trials.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("trials"),
        F.count_if(F.col("cv_score").isNull()).alias("failed"),
        F.max(F.when(best, F.col("primary_metric"))).alias("primary_metric"),
        F.max(F.when(best, F.col("algorithm"))).alias("best_algorithm"),
        F.max(F.when(best, F.col("primary_value"))).alias("best_value"),
    )
    per_run = earlier_max(per_run, "primary_metric", "run_id", "best_value", "earlier")
    costs = cost_by_run_model(priced_calls(records.where(F.col("call").isNotNull()).select("call.*"), prices))
    costs = costs.groupBy(F.col("run_id").alias("paid_run")).agg(
        *(F.sum(name).alias(name) for name in ("calls", "total_tokens", "est_cost_usd"))
    )
    both = per_run.join(costs, F.col("run_id").eqNullSafe(F.col("paid_run")), "full_outer")
    return both.select(
        F.coalesce("run_id", "paid_run").alias("run_id"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("trials", "failed")),
        "primary_metric",
        "best_algorithm",
        "best_value",
        F.when(F.col("primary_metric").isNotNull(), F.col("best_value") - F.col("earlier")).alias("gain"),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in ("calls", "total_tokens")),
        F.coalesce("est_cost_usd", F.lit(0.0)).alias("est_cost_usd"),
    )


def compare_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Archive the logged runs under ``out_dir`` (default: a fresh folder) and compare them."""
    base = out_dir or scratch_path(spark, "runs")
    records = archive_runs(tables.trial_log(spark, tables_dir), tables.llm_calls(spark, tables_dir), base)
    return run_comparison(records, tables.price_list(spark, tables_dir))
