"""Profiles of trailing windows, answered from saved summaries of single months.

A month is read once: per feature its summary holds the number of rows, the number
of NULLs, a distinct-count sketch and a quantile sketch. Summaries merge, so any
range of months is profiled without reading the panel again, and a new month costs
only its own rows.

A quantile's rank is off by less than 0.002 at 99 % confidence, a distinct count by
about 1.6 % (one standard deviation); merging months adds no error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import month_key
from propensia.operators.longform import long_numeric
from propensia.plans import tables
from propensia.plans.panel import DEFAULT_SPEC, PanelSpec, curated_panel, feature_columns, in_months, with_month
from propensia.session import scratch_path

QUANTILE_SIZE = 2048
DISTINCT_SIZE = 12
SUMMARY_SCHEMA = "feature string, n bigint, n_null bigint, distinct_values binary, quantiles binary, month string"


def summarise_months(panel: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """One mergeable summary per month and numeric feature of a curated panel."""
    values = long_numeric(with_month(panel, spec), feature_columns(panel, spec)[0], ["month"], drop_nulls=False)
    # adding 0.0 turns -0.0 into 0.0, so that both are one value
    return values.groupBy("feature", "month").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.hll_sketch_agg(F.when(F.col("value").isNotNull(), F.xxhash64(F.col("value") + 0.0)), DISTINCT_SIZE).alias("distinct_values"),
        F.kll_sketch_agg_double("value", QUANTILE_SIZE).alias("quantiles"),
    )


def saved_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The summaries under ``path``; empty before the first month is saved."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def add_new_months(raw: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> list[str]:
    """Summarise the months of ``raw`` that ``path`` doesn't hold yet; returns them.

    Only the month column is read to find them, and only their records are read
    after that. A month that was restated needs a new folder of summaries.
    """
    present = raw.where(F.col(spec.date).isNotNull()).select(month_key(spec.date).alias("month")).distinct()
    saved = saved_summaries(raw.sparkSession, path).select("month").distinct()
    new = sorted(r["month"] for r in present.join(saved, "month", "left_anti").collect())
    if new:
        summaries = summarise_months(curated_panel(in_months(raw, new, spec), spec), spec)
        summaries.repartition("month").write.mode("append").partitionBy("month").parquet(path)
    return new


def profile_windows(summaries: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Profile of every feature over the ``lengths`` calendar months that end with each summarised month."""
    first_day = F.to_date(F.concat("month", F.lit("-01")))
    ends = F.broadcast(summaries.select(F.col("month").alias("end_month")).distinct())
    windows = F.explode(F.array(*(F.lit(n) for n in lengths))).alias("months")
    member = summaries.select("*", windows).select(
        "*", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("ahead")
    )
    member = member.withColumn("end_month", F.date_format(F.add_months(first_day, F.col("ahead")), "yyyy-MM"))
    merged = member.join(ends, "end_month").groupBy("feature", "end_month", "months").agg(
        F.sum("n").alias("n"),
        F.sum("n_null").alias("n_null"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_values")).alias("n_distinct_approx"),
        F.kll_merge_agg_double("quantiles").alias("quantiles"),
    )
    known = F.col("n") > F.col("n_null")

    def quantile(q: float) -> F.Column:
        return F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(q)))

    return merged.select(
        "feature",
        "end_month",
        "months",
        "n",
        "n_null",
        F.when(known, F.col("n_distinct_approx")).otherwise(F.lit(0)).cast("long").alias("n_distinct_approx"),
        quantile(0.01).alias("p01"),
        quantile(0.5).alias("p50"),
        quantile(0.99).alias("p99"),
    )


def trailing_feature_profile(
    spark: SparkSession, tables_dir: str, lengths: Sequence[int] = (1, 3, 6), saved: str | None = None
) -> DataFrame:
    """Every numeric feature over trailing windows; ``saved`` keeps the monthly summaries from run to run."""
    path = saved or scratch_path(spark, "month-summaries")
    add_new_months(tables.raw_panel(spark, tables_dir), path)
    return profile_windows(saved_summaries(spark, path), lengths)
