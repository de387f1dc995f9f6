"""Streaming jobs over delivery folders.

Each job reads new delivery files with a declared schema, keeps exactly-once
progress in a checkpoint folder and writes through ``foreachBatch`` into
folders named by batch id. A batch replayed after a crash rewrites the same
folder with the same rows, so a restart neither loses nor repeats data.

* Panel curation is a log-structured upsert: every batch writes its records
  (latest per key within the batch) as a change set; the curated table is the
  latest record per (customer, month) over all change sets, and
  :func:`compact_curated` folds them into one snapshot.
* Usage totals and score counts keep exact de-duplication state (call or
  score ids, RocksDB-backed) and streaming aggregates in update mode; each
  batch merges the changed groups into a small versioned result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from propensia.functions.columns import month_key, psi_band
from propensia.operators.binning import bin_index
from propensia.operators.psi import FLOOR
from propensia.operators.quantiles import DECILES, exact_quantiles
from propensia.plans.curation import curate_deliveries, quarantine_rows
from propensia.plans.evaluation import distinct_scores
from propensia.plans.panel import DEFAULT_SPEC, PanelSpec
from propensia.plans.usage import price_expressions, with_tokens

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _stateful_session(spark: SparkSession) -> None:
    """Large de-duplication state lives in RocksDB on local disk, checkpointed with the query."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def _run(writer, available_now: bool = True, max_batches_timeout: int | None = None):
    q = writer.trigger(availableNow=True).start() if available_now else writer.start()
    q.awaitTermination(max_batches_timeout)
    return q


# ---------------------------------------------------------------------------
# panel curation
# ---------------------------------------------------------------------------
def stream_curate_panel(
    spark: SparkSession,
    deliveries: str,
    schema: T.StructType,
    out_dir: str,
    checkpoint: str,
    files_per_batch: int = 1,
    spec: PanelSpec = DEFAULT_SPEC,
):
    """Process every delivery not yet processed (available-now trigger) and stop."""
    out = out_dir.rstrip("/")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        quarantine_rows(batch, spec).write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id:08d}")
        curate_deliveries(batch, spec).write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id:08d}")

    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(deliveries)
    return _run(stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint))


def curated_view(spark: SparkSession, out_dir: str, schema: T.StructType, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """The curated panel: latest record per (customer, month) over all change sets."""
    changes = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(f"{out_dir.rstrip('/')}/changes")
    return curate_deliveries(changes, spec)


def quarantine_view(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    qs = T.StructType(list(schema.fields) + [T.StructField("reason", T.StringType())])
    return spark.read.schema(qs).option("recursiveFileLookup", "true").parquet(f"{out_dir.rstrip('/')}/quarantine")


def compact_curated(spark: SparkSession, out_dir: str, schema: T.StructType, target: str) -> DataFrame:
    """Fold all change sets into one curated snapshot at ``target`` (partitioned by month)."""
    from propensia.plans.curation import write_curated

    return write_curated(curated_view(spark, out_dir, schema), target)


# ---------------------------------------------------------------------------
# merge of changed aggregate groups into a small versioned result table
# ---------------------------------------------------------------------------
def _merge_groups(spark: SparkSession, result_dir: str, changed: DataFrame, keys: list[str], batch_id: int) -> None:
    """Write version ``batch_id`` = previous version with the changed groups replaced."""
    base = result_dir.rstrip("/")
    prev = latest_version(spark, base, changed.schema, before=batch_id)
    if prev is not None:
        cond = None
        for k in keys:
            c = prev[k].eqNullSafe(changed[k])
            cond = c if cond is None else cond & c
        merged = prev.join(changed, cond, "left_anti").unionByName(changed)
    else:
        merged = changed
    merged.coalesce(1).write.mode("overwrite").parquet(f"{base}/v={batch_id:08d}")


def latest_version(spark: SparkSession, base: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    versions = []
    for st in fs.listStatus(jvm_path):
        name = st.getPath().getName()
        if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            v = int(name[2:])
            if before is None or v < before:
                versions.append(v)
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{base}/v={max(versions):08d}")


# ---------------------------------------------------------------------------
# advisor usage totals
# ---------------------------------------------------------------------------
USAGE_KEYS = ["run_id", "model"]


def stream_usage_totals(spark: SparkSession, calls: str, schema: T.StructType, prices: DataFrame, out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Per (run, model) call counts, token sums and cost, kept current as calls arrive.

    A call id seen in any earlier batch is ignored (exact de-duplication state).
    """
    _stateful_session(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(calls)
    pat, pin, pout = price_expressions(prices, F.col("model"))
    per_call = with_tokens(stream.dropDuplicates(["call_id"]))
    cost = F.when(F.col("cached"), F.lit(0.0)).otherwise(F.col("input_tokens") / 1000 * pin + F.col("output_tokens") / 1000 * pout)
    per_call = per_call.withColumn("est_cost_usd", F.round(cost, 6))
    agg = per_call.groupBy(*USAGE_KEYS).agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("cached")).alias("api_calls"),
        F.count_if(F.col("cached")).alias("cache_hits"),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("cached_tokens").alias("cached_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("thinking_tokens").alias("thinking_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.sum("est_cost_usd").alias("est_cost_usd"),
    )
    out = out_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.withColumn("est_cost_usd", F.round("est_cost_usd", 6))
        _merge_groups(spark, f"{out}/totals", changed, USAGE_KEYS, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(w)


# ---------------------------------------------------------------------------
# score feed counts
# ---------------------------------------------------------------------------
SCORE_KEYS = ["model_version", "month"]


def stream_score_counts(spark: SparkSession, scores: str, schema: T.StructType, out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Per (model version, month): distinct scores, missing scores, mean score, last scored_at.

    Re-delivered score ids are ignored however late they arrive; late records count.
    """
    _stateful_session(spark)
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(scores)
    d = stream.dropDuplicates(["score_id"]).withColumn("month", month_key("snapshot_month"))
    missing = F.col("score").isNull() | F.isnan("score")
    agg = d.groupBy(*SCORE_KEYS).agg(
        F.count(F.lit(1)).alias("n_scores"),
        F.count_if(missing).alias("n_missing"),
        F.sum(F.when(~missing, F.col("score"))).alias("_sum"),
        F.count(F.when(~missing, F.col("score"))).alias("_cnt"),
        F.max("scored_at").alias("last_scored_at"),
    )
    out = out_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            *SCORE_KEYS, "n_scores", "n_missing", (F.col("_sum") / F.col("_cnt")).alias("mean_score"), "last_scored_at"
        )
        _merge_groups(spark, f"{out}/counts", changed, SCORE_KEYS, batch_id)

    w = agg.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint)
    return _run(w)


# ---------------------------------------------------------------------------
# score drift
# ---------------------------------------------------------------------------
BIN_KEYS = ["model_version", "month", "bin"]


def save_score_baseline(scores: DataFrame, months: Sequence[str], path: str) -> None:
    """Per model version: decile edges of the scores of its development ``months`` and each bin's share."""
    s = distinct_scores(scores).where(month_key("snapshot_month").isin(list(months))).select("model_version", "score")
    edges = exact_quantiles(s, ["model_version"], DECILES, value_col="score")
    edges = F.broadcast(edges.select(F.col("model_version").alias("version"), F.array_sort(F.array_distinct("q")).alias("edges")))
    binned = s.join(edges, F.col("model_version").eqNullSafe(F.col("version")))
    counts = binned.groupBy("model_version", "edges", bin_index(F.col("score"), F.col("edges")).alias("bin")).count()
    shares = F.map_from_entries(F.collect_list(F.struct("bin", "count")))
    baseline = counts.groupBy("model_version", "edges").agg(F.sum("count").alias("n_baseline"), shares.alias("counts"))
    baseline.withColumn("last_month", F.lit(max(months))).write.parquet(path)


def stream_score_drift(spark: SparkSession, scores: str, schema: T.StructType, baseline: str, out_dir: str, checkpoint: str, files_per_batch: int = 1):
    """Counts per model version, month and baseline bin of the scores of later months, kept current as they arrive.

    Missing scores are bin 0. A score id seen in any earlier batch is ignored.
    """
    _stateful_session(spark)
    saved = spark.read.parquet(baseline)
    last = saved.agg(F.max("last_month")).first()[0]
    edges = F.broadcast(saved.select(F.col("model_version").alias("version"), "edges"))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(scores)
    later = stream.withColumn("month", month_key("snapshot_month"))
    later = later.where(F.col("month") > F.lit(last or "")).dropDuplicates(["score_id"])
    missing = F.col("score").isNull() | F.isnan("score")
    place = F.when(missing, 0).otherwise(F.coalesce(bin_index(F.col("score"), F.col("edges")), F.lit(1)))
    binned = later.join(edges, F.col("model_version").eqNullSafe(F.col("version")), "left").withColumn("bin", place)
    counts = binned.groupBy(*BIN_KEYS).agg(F.count(F.lit(1)).alias("c"))
    out = out_dir.rstrip("/")

    def merge(batch: DataFrame, batch_id: int) -> None:
        _merge_groups(spark, f"{out}/bins", batch, BIN_KEYS, batch_id)

    return _run(counts.writeStream.outputMode("update").foreachBatch(merge).option("checkpointLocation", checkpoint))


def score_drift(spark: SparkSession, baseline: str, out_dir: str) -> DataFrame:
    """Per model version and month: scores, missing scores, and their PSI against the baseline.

    A bin without scores makes the PSI infinite; it is NULL if the version has no
    baseline or the month no scores.
    """
    schema = "model_version string, month string, bin int, c bigint"
    bins = latest_version(spark, f"{out_dir.rstrip('/')}/bins", schema)
    if bins is None:
        bins = spark.createDataFrame([], schema)
    found = F.map_from_entries(F.collect_list(F.struct("bin", "c")))
    months = bins.groupBy("model_version", "month").agg(
        F.sum(F.when(F.col("bin") > 0, F.col("c")).otherwise(0)).alias("n"),
        F.sum(F.when(F.col("bin") == 0, F.col("c")).otherwise(0)).alias("n_missing"),
        found.alias("found"),
    )
    saved = spark.read.parquet(baseline).withColumnRenamed("model_version", "version")
    both = months.join(F.broadcast(saved), F.col("model_version").eqNullSafe(F.col("version")), "left")

    def term(k: F.Column) -> F.Column:
        expected = F.coalesce(F.try_element_at("counts", k) / F.col("n_baseline"), F.lit(FLOOR))
        actual = F.coalesce(F.try_element_at("found", k), F.lit(0)) / F.col("n")
        return F.when(actual == 0, F.lit(float("inf"))).otherwise((actual - expected) * F.log(actual / expected))

    every = F.sequence(F.lit(1), F.greatest(F.size("edges") - 1, F.lit(1)))
    psi = F.when((F.col("n") > 0) & F.col("edges").isNotNull(), F.aggregate(F.transform(every, term), F.lit(0.0), lambda a, x: a + x))
    return both.select("model_version", "month", "n", "n_missing", psi.alias("psi")).withColumn("band", psi_band(F.col("psi")))
