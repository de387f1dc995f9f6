"""Accounting of advisor (language-model) calls logged by modelling runs.

Token counts come from whichever provider metadata is present, with a
length-based estimate when none is; calls are priced by the first matching
model-name pattern of the price list, cache hits are free; roll-ups go per run
and model, and per model and step with subtotals. The response cache split
hashes model and prompt exactly as the cache does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.plans import tables
from propensia.session import scratch_path

MAX_PRICE_PATTERNS = 10_000


def _first_nonzero(*cols: Column) -> Column:
    out = F.lit(None).cast("long")
    for c in reversed(cols):
        out = F.when(c.isNotNull() & (c != 0), c).otherwise(out)
    return out


def distinct_calls(calls: DataFrame) -> DataFrame:
    """Calls with double-logged copies removed (copies share ``call_id``)."""
    return calls.dropDuplicates(["call_id"])


def with_tokens(calls: DataFrame) -> DataFrame:
    """Add input/cached/output/thinking/total token columns and ``estimated``."""
    u = F.col("usage.usage_metadata")
    m = F.col("usage.response_metadata")
    inp = _first_nonzero(u["input_tokens"], m["prompt_token_count"])
    cached = F.coalesce(_first_nonzero(u["input_token_details"]["cache_read"], m["cached_content_token_count"]), F.lit(0))
    out0 = _first_nonzero(u["output_tokens"], m["candidates_token_count"])
    think = F.coalesce(_first_nonzero(u["output_token_details"]["reasoning"], m["thoughts_token_count"]), F.lit(0))
    df = calls.select("*", inp.alias("_in"), cached.alias("_ca"), out0.alias("_out0"), think.alias("_th"))
    out = F.when((F.col("_th") > 0) & F.col("_out0").isNotNull() & (F.col("_out0") >= F.col("_th")), F.col("_out0") - F.col("_th")).otherwise(F.col("_out0"))
    df = df.withColumn("_out", out)
    est = F.coalesce(F.col("_in"), F.lit(0)).eqNullSafe(0) & F.coalesce(F.col("_out"), F.lit(0)).eqNullSafe(0)
    df = df.withColumn("estimated", est)
    df = df.select(
        *[c for c in calls.columns],
        F.when(F.col("estimated"), F.floor(F.length("prompt") / 4)).otherwise(F.coalesce("_in", F.lit(0))).cast("long").alias("input_tokens"),
        F.when(F.col("estimated"), F.lit(0)).otherwise(F.col("_ca")).cast("long").alias("cached_tokens"),
        F.when(F.col("estimated"), F.floor(F.length("response") / 4)).otherwise(F.coalesce("_out", F.lit(0))).cast("long").alias("output_tokens"),
        F.when(F.col("estimated"), F.lit(0)).otherwise(F.col("_th")).cast("long").alias("thinking_tokens"),
        "estimated",
    )
    return df.withColumn(
        "total_tokens", F.col("input_tokens") + F.col("cached_tokens") + F.col("output_tokens") + F.col("thinking_tokens")
    )


def price_expressions(prices: DataFrame, model: Column) -> tuple[Column, Column, Column]:
    """(matched_pattern, input_per_1k, output_per_1k) as CASE expressions.

    The price list is a small fixed table; its size is checked before it is
    turned into an expression tried in ``match_order`` (first substring match
    wins, else the ``default`` row).
    """
    n = prices.count()
    if n > MAX_PRICE_PATTERNS:
        raise ValueError(f"price list has {n} rows; expected a small table of model patterns")
    rows = prices.collect()
    default = [r for r in rows if r["model_pattern"] == "default"]
    ordered = sorted((r for r in rows if r["model_pattern"] != "default" and r["match_order"] is not None), key=lambda r: r["match_order"])
    d = default[0] if default else None
    pat = F.lit(d["model_pattern"] if d else None)
    pin = F.lit(d["input_per_1k"] if d else None).cast("double")
    pout = F.lit(d["output_per_1k"] if d else None).cast("double")
    for r in reversed(ordered):
        hit = model.isNotNull() & model.contains(r["model_pattern"])
        pat = F.when(hit, F.lit(r["model_pattern"])).otherwise(pat)
        pin = F.when(hit, F.lit(float(r["input_per_1k"]))).otherwise(pin)
        pout = F.when(hit, F.lit(float(r["output_per_1k"]))).otherwise(pout)
    return pat, pin, pout


def priced_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Distinct calls with tokens, matched pattern and ``est_cost_usd`` (6 decimals)."""
    t = with_tokens(distinct_calls(calls))
    pat, pin, pout = price_expressions(prices, F.col("model"))
    cost = F.when(F.col("cached"), F.lit(0.0)).otherwise(
        F.col("input_tokens") / 1000 * pin + F.col("output_tokens") / 1000 * pout
    )
    return t.withColumn("matched_pattern", pat).withColumn("est_cost_usd", F.round(cost, 6))


def usage_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = with_tokens(distinct_calls(tables.llm_calls(spark, tables_dir)))
    return t.select("call_id", "input_tokens", "cached_tokens", "output_tokens", "thinking_tokens", "total_tokens", "estimated")


def usage_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = priced_calls(tables.llm_calls(spark, tables_dir), tables.price_list(spark, tables_dir))
    return p.select("call_id", "run_id", "label", "model", "cached", "matched_pattern", "input_tokens", "output_tokens", "est_cost_usd")


def _totals() -> list[Column]:
    return [
        F.count(F.lit(1)).alias("calls"),
        F.count_if(~F.col("cached")).alias("api_calls"),
        F.count_if(F.col("cached")).alias("cache_hits"),
    ]


def cost_by_run_model(priced: DataFrame) -> DataFrame:
    return priced.groupBy("run_id", "model").agg(
        *_totals(),
        F.sum("input_tokens").alias("input_tokens"),
        F.sum("cached_tokens").alias("cached_tokens"),
        F.sum("output_tokens").alias("output_tokens"),
        F.sum("thinking_tokens").alias("thinking_tokens"),
        F.sum("total_tokens").alias("total_tokens"),
        F.round(F.sum("est_cost_usd"), 6).alias("est_cost_usd"),
    )


def llm_cost_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per (run, model) summary. The per-call cost log and the summary are written to
    ``out_dir`` (default: a fresh folder under the checkpoint location); the
    summary is read back from there."""
    priced = priced_calls(tables.llm_calls(spark, tables_dir), tables.price_list(spark, tables_dir))
    base = (out_dir or scratch_path(spark, "llm-costs")).rstrip("/")
    priced.drop("prompt", "response", "usage").write.mode("overwrite").parquet(f"{base}/call_costs")
    calls = spark.read.parquet(f"{base}/call_costs")
    summary = cost_by_run_model(calls)
    summary.write.mode("overwrite").parquet(f"{base}/run_summary")
    return spark.read.schema(summary.schema).parquet(f"{base}/run_summary")


def append_usage_rows(priced: DataFrame, path: str) -> None:
    """Append per-call usage rows to a shared usage table (header-free Parquet, schema kept)."""
    cols = ["run_id", "label", "model", "call_id", "input_tokens", "cached_tokens", "output_tokens", "thinking_tokens", "total_tokens", "cached", "estimated", "est_cost_usd"]
    priced.select(*cols).write.mode("append").parquet(path)


def usage_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail rows per (model, step), a subtotal per model and a grand total."""
    priced = priced_calls(tables.llm_calls(spark, tables_dir), tables.price_list(spark, tables_dir))
    r = priced.rollup("model", "label").agg(
        *_totals(),
        F.sum("total_tokens").alias("total_tokens"),
        F.round(F.sum("est_cost_usd"), 6).alias("est_cost_usd"),
        F.grouping_id().alias("_gid"),
    )
    level = F.when(F.col("_gid") == 0, "detail").when(F.col("_gid") == 1, "model").otherwise("total")
    return r.select(level.alias("level"), "model", "label", "calls", "api_calls", "cache_hits", "total_tokens", "est_cost_usd")


def prompt_cache_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache key per call and the first call holding that key; repeats are cache hits."""
    c = distinct_calls(tables.llm_calls(spark, tables_dir))
    key = F.sha2(F.concat(F.coalesce(F.col("model"), F.lit("")), F.lit("\u0000"), F.col("prompt")), 256)
    k = c.select("call_id", "called_at", key.alias("cache_key"))
    first = k.groupBy("cache_key").agg(F.min_by("call_id", F.struct("called_at", "call_id")).alias("first_call_id"))
    return k.join(first, "cache_key").select(
        "call_id", "cache_key", "first_call_id", (F.col("call_id") != F.col("first_call_id")).alias("repeat")
    )
