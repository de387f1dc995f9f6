"""Panel curation, scans, samples, fingerprints, aliases and splits.

``ingest_panel`` turns raw deliveries into the curated table (latest load per
customer and month, month normalised to its first day, NaN as NULL) and
quarantines records without a month. The other jobs read the panel through
declared projections and pushed filters, split it out of time, sample it
reproducibly, fingerprint its content and give its columns neutral aliases.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import month_key, month_start
from propensia.operators.ordering import ordered_prefix
from propensia.plans import tables
from propensia.plans.panel import (
    DEFAULT_SPEC,
    DEFAULT_WINDOWS,
    PanelSpec,
    Windows,
    curated_panel,
    in_months,
    latest_per_key,
    normalise_nan,
)
from propensia.session import materialize, scratch_path
from propensia.sources.readers import scan_window
from propensia.sources.schema import schema_check as resolve_schema
from propensia.sources.schema import validate_roles


def curate_deliveries(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Curated rows: one per (customer, month start), latest load wins (tie: greatest record id)."""
    dated = raw.where(F.col(spec.date).isNotNull()).withColumn(spec.date, month_start(spec.date))
    best = latest_per_key(dated, [spec.group, spec.date], [F.col(spec.loaded_at).desc_nulls_last(), F.col(spec.record_id).desc_nulls_last()])
    return normalise_nan(best).select(*raw.columns)


def quarantine_rows(raw: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return raw.where(F.col(spec.date).isNull()).withColumn("reason", F.lit(f"missing {spec.date}"))


def upsert_panel(current: DataFrame | None, incoming: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Merge new deliveries into a curated table: the latest load per key wins."""
    rows = incoming if current is None else current.unionByName(incoming.select(*current.columns))
    return curate_deliveries(rows, spec)


def write_curated(df: DataFrame, path: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Write a curated table partitioned by month (for pruning) and read it back in column order."""
    df.write.mode("overwrite").partitionBy(spec.date).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def committed_versions(spark: SparkSession, base: str) -> list[int]:
    """Committed versions (folders ``version=N`` holding a _SUCCESS marker) under ``base``."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(base)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def ingest_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the raw deliveries into the curated panel under ``out_dir``.

    The curated table is kept as numbered snapshots ``curated/version=N``: a
    run reads the latest snapshot (if any), merges the deliveries into it
    (latest load per customer and month wins) and writes the next snapshot,
    partitioned by month; records without a month go to
    ``quarantine/version=N``. Readers take the highest committed version, so
    a failed run leaves the previous snapshot intact, and rerunning on the
    same deliveries gives the same rows.
    """
    raw = tables.raw_panel(spark, tables_dir)
    base = (out_dir or scratch_path(spark, "panel")).rstrip("/")
    versions = committed_versions(spark, f"{base}/curated")
    current = None
    if versions:
        cur = spark.read.parquet(f"{base}/curated/version={versions[-1]}")
        current = cur.select(*[F.col(c).cast(raw.schema[c].dataType) for c in raw.columns])
    nxt = (versions[-1] + 1) if versions else 1
    quarantine_rows(raw).write.mode("overwrite").parquet(f"{base}/quarantine/version={nxt}")
    return write_curated(upsert_panel(current, raw), f"{base}/curated/version={nxt}")


def scan_panel_window(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] = ("customer_id", "snapshot_month", "segment", "total_credit_amt_3m", "cc_conversion_next_1m"),
    month_lo: str = "2025-03",
    month_hi: str = "2025-06",
) -> DataFrame:
    return scan_window(tables.raw_panel(spark, tables_dir), DEFAULT_SPEC.date, columns, month_lo, month_hi)


def sample_rows(df: DataFrame, n: int, seed: int, key: Sequence[str]) -> DataFrame:
    """At most ``n`` rows chosen by a seeded hash of ``key``; independent of partitioning.

    A uniform hash threshold keeps about n + 6 sqrt(n) candidate rows (checked,
    widened if short); the exact n smallest hashes among them are then taken
    with a distributed ordering, so no step gathers more than the candidates.
    """
    total = df.count()
    if n >= total:
        return df
    h = F.xxhash64(*[F.col(k) for k in key], F.lit(seed))
    hashed = df.withColumn("_h", h)
    frac = min(1.0, (n + 6 * math.sqrt(n) + 100) / total)
    while True:
        limit = -(2**63) + frac * (2**64)
        cand = hashed.where(F.col("_h") < F.lit(int(min(limit, 2**63 - 1))) if frac < 1.0 else F.lit(True))
        if frac >= 1.0 or cand.count() >= n:
            break
        frac = min(1.0, frac * 2)
    ranked = ordered_prefix(cand, [], [F.col("_h"), *[F.col(k) for k in key]])
    return ranked.where(F.col("_pos") < n).select(*df.columns)


def sample_panel_rows(spark: SparkSession, tables_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    p = tables.panel(spark, tables_dir)
    return sample_rows(p, n, seed, [DEFAULT_SPEC.group, DEFAULT_SPEC.date])


def fingerprint(df: DataFrame) -> DataFrame:
    """(n_rows, digest): order-insensitive content digest; NULLs are marked explicitly."""
    cols = [F.col(c) for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cols])
    h1 = F.xxhash64(nulls, *cols)
    h2 = F.xxhash64(F.lit("second"), nulls, *cols)
    a = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.bit_xor(h1).alias("x1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    )
    text = F.concat_ws("|", F.col("n_rows").cast("string"), F.coalesce(F.col("s1").cast("string"), F.lit("0")),
                       F.coalesce(F.col("x1").cast("string"), F.lit("0")), F.coalesce(F.col("s2").cast("string"), F.lit("0")))
    return a.select("n_rows", F.sha2(text, 256).alias("digest"))


def panel_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fingerprint(tables.panel(spark, tables_dir))


@dataclass
class AliasMap:
    forward: dict[str, str]
    roles: dict[str, str]

    @property
    def reverse(self) -> dict[str, str]:
        return {v: k for k, v in self.forward.items()}

    def unalias(self, names: Sequence[str]) -> list[str]:
        rev = self.reverse
        return [rev.get(n, n) for n in names]


def build_alias_map(columns: Sequence[str], target: str, date: str | None = None, group: str | None = None) -> AliasMap:
    """Neutral names: one fixed name per role, and numbered names for the features in table order."""
    named = {"target": (target, "target"), "date": (date, "snapshot_date"), "group": (group, "entity_id")}
    roles = {column: role for role, (column, _) in named.items() if column is not None}
    if absent := sorted(set(roles) - set(columns)):
        raise ValueError(f"role columns not found: {', '.join(absent)}")
    features = [c for c in columns if c not in roles]
    aliases = {c: f"col_{k:04d}" for k, c in enumerate(features, 1)} | {c: named[role][1] for c, role in roles.items()}
    return AliasMap({c: aliases[c] for c in columns}, {c: roles.get(c, "feature") for c in columns})


def alias_frame(spark: SparkSession, amap: AliasMap) -> DataFrame:
    rows = [(real, alias, amap.roles[real]) for real, alias in amap.forward.items()]
    return spark.createDataFrame(rows, "real_name string, alias string, role string")


def apply_aliases(df: DataFrame, amap: AliasMap) -> DataFrame:
    return df.withColumnsRenamed({k: v for k, v in amap.forward.items() if k in df.columns})


def alias_panel_columns(spark: SparkSession, tables_dir: str, map_path: str | None = None, view: str = "aliased_panel") -> DataFrame:
    """Alias map of the panel; registers the aliased panel as a temporary view and writes the map."""
    raw = tables.raw_panel(spark, tables_dir)
    spec = DEFAULT_SPEC
    validate_roles(raw, spec.target, spec.date, spec.group)
    amap = build_alias_map(raw.columns, spec.target, spec.date, spec.group)
    apply_aliases(raw, amap).createOrReplaceTempView(view)
    frame = alias_frame(spark, amap)
    path = map_path or scratch_path(spark, "alias-map")
    frame.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def unalias(report: DataFrame, amap: AliasMap, column: str = "feature") -> DataFrame:
    """Replace alias names in ``column`` by real names; unknown names pass through."""
    pairs = [x for a, r in amap.reverse.items() for x in (F.lit(a), F.lit(r))]
    m = F.create_map(*pairs)
    return report.withColumn(column, F.coalesce(m[F.col(column)], F.col(column)))


def unalias_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """IV table computed on the aliased panel, translated back to real column names."""
    from propensia.plans.panel import feature_columns
    from propensia.plans.scorecard import iv_table_of, labelled_train

    raw = tables.raw_panel(spark, tables_dir)
    s = DEFAULT_SPEC
    amap = build_alias_map(raw.columns, s.target, s.date, s.group)
    aspec = PanelSpec(
        target=amap.forward[s.target], date=amap.forward[s.date], group=amap.forward[s.group],
        loaded_at=amap.forward[s.loaded_at], record_id=amap.forward[s.record_id],
    )
    # the table is computed in several passes
    p = materialize(curated_panel(in_months(apply_aliases(raw, amap), DEFAULT_WINDOWS.train, aspec), aspec))
    num, cat = feature_columns(p, aspec)
    iv = iv_table_of(labelled_train(p, DEFAULT_WINDOWS, aspec), num, cat, aspec.target)
    return unalias(iv, amap)


def schema_check(
    spark: SparkSession,
    tables_dir: str,
    requested: Sequence[str] = ("cc_conversion_next_1m", " Snapshot_Month ", "CUSTOMER_ID", "segmnt"),
) -> DataFrame:
    return resolve_schema(spark, tables.raw_panel(spark, tables_dir), requested)


def split_report(split_rows: DataFrame, name: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    return split_rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(month_key(spec.date)).alias("first_month"),
        F.max(month_key(spec.date)).alias("last_month"),
        F.round(F.avg(F.coalesce((F.col(spec.target) == 1).cast("double"), F.lit(0.0))), 4).alias("pos_ratio"),
    ).select(F.lit(name).alias("split"), "*")


def split_by_snapshot(
    spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS, out_dir: str | None = None
) -> DataFrame:
    """Write the train and OOT sets and report rows, month range and positive ratio of each."""
    p = tables.panel(spark, tables_dir, months=[*windows.train, *windows.oot])
    base = (out_dir or scratch_path(spark, "split")).rstrip("/")
    in_months(p, windows.train).write.mode("overwrite").parquet(f"{base}/train")
    in_months(p, windows.oot).write.mode("overwrite").parquet(f"{base}/oot")
    train = spark.read.schema(p.schema).parquet(f"{base}/train")
    oot = spark.read.schema(p.schema).parquet(f"{base}/oot")
    return split_report(train, "train").unionByName(split_report(oot, "oot"))


def split_by_date(spark: SparkSession, tables_dir: str, oot_start: str = "2025-11-01 00:00:00", train_end: str | None = None) -> DataFrame:
    """Train <= train_end (default one day before oot_start), OOT >= oot_start, the rest neither."""
    p = tables.panel(spark, tables_dir)
    start = F.to_timestamp(F.lit(oot_start))
    end = F.to_timestamp(F.lit(train_end)) if train_end else start - F.expr("INTERVAL 1 DAY")
    ts = F.col(DEFAULT_SPEC.date).cast("timestamp")
    side = F.when(ts <= end, "train").when(ts >= start, "oot").otherwise("neither")
    got = p.groupBy(side.alias("side")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(DEFAULT_SPEC.date).alias("min_date"), F.max(DEFAULT_SPEC.date).alias("max_date")
    )
    sides = spark.createDataFrame([("train",), ("oot",), ("neither",)], "side string")
    return sides.join(got, "side", "left").select("side", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), "min_date", "max_date")


def default_windows(months: Sequence[str]) -> tuple[list[str], list[str], int]:
    """(train, oot, observation_months) for a sorted month list."""
    n = len(months)
    n_oot = 2 if n >= 6 else (1 if n >= 1 else 0)
    oot = list(months[n - n_oot:]) if n else []
    train = list(months[: n - n_oot])
    obs = 3 if n >= 4 else max(1, n - n_oot)
    return train, oot, obs


def snapshot_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = tables.panel(spark, tables_dir)
    months = sorted(r["m"] for r in p.select(month_key(DEFAULT_SPEC.date).alias("m")).distinct().collect())
    train, oot, obs = default_windows(months)
    rows = [(m, i + 1, "oot" if m in oot else "train", obs) for i, m in enumerate(months)]
    return spark.createDataFrame(rows, "month string, position int, window string, observation_months int")


def train_month_records(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    raw = tables.raw_panel(spark, tables_dir)
    return raw.where(F.col(DEFAULT_SPEC.date).isNotNull()).transform(lambda d: in_months(d, windows.train))


def dedupe_rows(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    """Training-month records with exact duplicates (all columns equal) removed."""
    return train_month_records(spark, tables_dir, windows).distinct()


def cleaning_report(spark: SparkSession, tables_dir: str, windows: Windows = DEFAULT_WINDOWS) -> DataFrame:
    rows = train_month_records(spark, tables_dir, windows)
    cols = rows.columns
    nulls = sum(F.count_if(F.col(c).isNull()) for c in cols)
    before = rows.agg(F.count(F.lit(1)).alias("rows"), nulls.alias("null_cells"))
    distinct = rows.distinct()
    after = distinct.agg(F.count(F.lit(1)).alias("rows"), sum(F.count_if(F.col(c).isNull()) for c in cols).alias("null_cells"))
    b = before.crossJoin(after.select(F.col("rows").alias("d_rows")))
    first = b.select(F.lit("before").alias("stage"), "rows", "null_cells", (F.col("rows") - F.col("d_rows")).alias("duplicate_rows"))
    second = after.select(F.lit("after").alias("stage"), "rows", "null_cells", F.lit(0).cast("long").alias("duplicate_rows"))
    return first.unionByName(second)
