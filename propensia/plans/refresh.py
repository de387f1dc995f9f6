"""A published panel that later deliveries bring up to date month by month.

Rows lie in one folder per refresh and month. A version is a small table with one
row per month: the folder of its rows, their number and a digest per column. A
refresh writes folders only for months in which a row was added or changed and
then publishes a new version that names them beside the untouched ones. Earlier
versions stay readable, and a refresh that fails publishes nothing.

The digests form a tree (column, month, whole panel), so two versions or two
copies of a panel are compared down to month and column without reading a row.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import month_key
from propensia.plans.curation import committed_versions, curate_deliveries, quarantine_rows
from propensia.plans.panel import DEFAULT_SPEC, PanelSpec, in_months
from propensia.session import materialize

_DIGEST = "_digest_"


def column_digests(rows: DataFrame, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """(month, rows, digests): per month a digest of each column's values, in one pass.

    A digest combines hashes of (customer, value), so it depends neither on the order
    of rows nor on files. ``rows`` holds one row per customer and month.
    """

    def digest(name: str) -> Column:
        missing = F.col(name).isNull()
        halves = [F.bit_xor(F.xxhash64(F.lit(salt), F.col(spec.group), missing, F.col(name))) for salt in ("a", "b")]
        return F.concat(*(F.lpad(F.lower(F.hex(half)), 16, "0") for half in halves)).alias(_DIGEST + name)

    months = rows.groupBy(month_key(spec.date).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"), *(digest(name) for name in rows.columns)
    )
    pairs = [x for name in rows.columns for x in (F.lit(name), F.col(_DIGEST + name))]
    return months.select("month", "rows", F.create_map(*pairs).alias("digests"))


def month_digests(version: DataFrame) -> DataFrame:
    """(month, digest): one digest for all columns of a month."""
    entries = F.transform(F.array_sort(F.map_entries("digests")), lambda e: F.concat_ws("=", e["key"], e["value"]))
    return version.select("month", F.sha2(F.concat_ws("|", F.col("rows").cast("string"), entries), 256).alias("digest"))


def root_digest(version: DataFrame) -> str:
    """One digest for the whole panel; a version has one row per calendar month."""
    months = F.array_sort(F.collect_list(F.concat_ws("=", "month", "digest")))
    return month_digests(version).agg(F.sha2(F.concat_ws("|", months), 256)).first()[0]


def differing_columns(old: DataFrame, new: DataFrame) -> DataFrame:
    """(month, column) of every digest that differs between two versions or is in one only."""
    sides = [v.select("month", F.explode("digests").alias("column", side)) for v, side in ((old, "old"), (new, "new"))]
    both = sides[0].join(sides[1], ["month", "column"], "full_outer")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select("month", "column")


def panel_version(spark: SparkSession, base: str, version: int | None = None) -> DataFrame | None:
    """(month, folder, rows, digests) of a published version, by default the latest; None before the first."""
    published = committed_versions(spark, f"{base}/versions")
    if not published:
        return None
    return spark.read.parquet(f"{base}/versions/version={version or published[-1]}")


def read_published(version: DataFrame, columns: DataFrame) -> DataFrame:
    """Rows of a version, or of those of its months that are left in it, with the schema of ``columns``."""
    folders = [r["folder"] for r in version.select("folder").collect()]
    if not folders:
        return columns.limit(0)
    return columns.sparkSession.read.schema(columns.schema).parquet(*folders)


def refresh(incoming: DataFrame, base: str, spec: PanelSpec = DEFAULT_SPEC) -> DataFrame:
    """Take new deliveries into the panel under ``base``; returns what changed in each month.

    One row per month of the new version: ``rows_before``, ``rows_after``, ``added``
    and ``changed`` customers, ``changed_columns`` in which a customer's row now
    differs, and whether the month's files were ``rewritten``. As in a full load,
    the latest ``loaded_at`` per customer and month wins. Records without a month
    go to ``quarantine``. Only the months that occur in ``incoming`` are read. If
    nothing changed, no version is published.
    """
    spark, base, run = incoming.sparkSession, base.rstrip("/"), uuid.uuid4().hex[:12]
    quarantine_rows(incoming, spec).write.parquet(f"{base}/quarantine/{run}")
    arrived = materialize(curate_deliveries(incoming, spec))
    schema = "month string, folder string, rows bigint, digests map<string,string>"
    before = panel_version(spark, base)
    if before is None:
        before = spark.createDataFrame([], schema)

    touched = [r[0] for r in arrived.select(month_key(spec.date)).distinct().collect()]
    stored = read_published(before.where(F.col("month").isin(touched)), arrived)
    keys = [spec.group, spec.date]
    old = stored.select(*keys, F.struct(*stored.columns).alias("old"))
    new = arrived.select(*keys, F.struct(*arrived.columns).alias("new"))
    matched = new.join(old, (new[spec.group].eqNullSafe(old[spec.group])) & (new[spec.date] == old[spec.date]), "left")
    # comparing structs ranks NULL lowest, as the curation does
    new_load, old_load = (F.struct(F.col(s)[spec.loaded_at], F.col(s)[spec.record_id]) for s in ("new", "old"))
    values = [name for name in arrived.columns if name not in keys]
    differs = F.array_compact(
        F.array(*(F.when(~F.col("new")[name].eqNullSafe(F.col("old")[name]), F.lit(name)) for name in values))
    )
    added = F.col("old").isNull()
    delta = materialize(
        matched.select("new", added.alias("added"), F.when(added, F.array().cast("array<string>")).otherwise(differs).alias("columns"))
        .where(added | ((new_load >= old_load) & (F.size("columns") > 0)))
    )
    month = month_key(F.col("new")[spec.date]).alias("month")
    counts = delta.groupBy(month).agg(F.count_if("added").alias("added"), F.count_if(~F.col("added")).alias("changed"))
    named = delta.select(month, F.explode("columns").alias("column")).groupBy("month", "column").count()
    named = named.groupBy("month").agg(F.array_sort(F.collect_list("column")).alias("changed_columns"))
    changes = materialize(counts.join(named, "month", "left"))
    rewritten = [r["month"] for r in changes.select("month").collect()]

    after = before
    if rewritten:
        fresh = delta.select("new.*")
        same = stored[spec.group].eqNullSafe(fresh[spec.group]) & (stored[spec.date] == fresh[spec.date])
        rows = in_months(stored, rewritten, spec).join(fresh, same, "left_anti").unionByName(fresh)
        folder = f"{base}/months/{run}"
        keyed = rows.withColumn("month", month_key(spec.date)).hint("rebalance", "month")
        keyed.write.partitionBy("month").parquet(folder)
        written = spark.read.schema(arrived.schema).parquet(folder)
        place = F.concat(F.lit(f"{folder}/month="), F.col("month")).alias("folder")
        updated = column_digests(written, spec).select("month", place, "rows", "digests")
        number = max(committed_versions(spark, f"{base}/versions"), default=0) + 1
        kept = before.where(~F.col("month").isin(rewritten))
        kept.unionByName(updated).coalesce(1).write.parquet(f"{base}/versions/version={number}")
        after = panel_version(spark, base, number)

    report = after.select("month", F.col("rows").alias("rows_after"))
    report = report.join(before.select("month", F.col("rows").alias("rows_before")), "month", "left").join(changes, "month", "left")
    none = F.array().cast("array<string>")
    return report.select(
        "month",
        *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("rows_before", "rows_after", "added", "changed")),
        F.coalesce("changed_columns", none).alias("changed_columns"),
        F.col("added").isNotNull().alias("rewritten"),
    )
