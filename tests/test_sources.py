"""Readers, registry, schema helpers and sinks."""

import pytest

from propensia.plans import tables, usage
from propensia.sources.readers import default_registry, scan_file, scan_window
from propensia.sources.schema import diff_schemas


def test_scan_file_by_suffix_and_pruning(spark, sf001, tmp_path):
    path = f"{sf001}/price_list.parquet"
    df = scan_file(spark, path, ["model_pattern", "unknown_column"])
    assert df.columns == ["model_pattern"]
    assert scan_file(spark, path, ["nothing_matches"]).columns == spark.read.parquet(path).columns
    csv = str(tmp_path / "prices")
    spark.read.parquet(path).coalesce(1).write.option("header", True).csv(csv)
    back = scan_file(spark, csv)
    assert back.count() == 4 and "input_per_1k" in back.columns


def test_registry_lookup(spark, sf001):
    reg = default_registry()
    assert reg.keys() == ["file", "table", "lake", "sql"]
    assert reg.load("file", spark, f"{sf001}/price_list.parquet").count() == 4
    with pytest.raises(KeyError):
        reg.get("impala")


def test_scan_window_month_end_dates(spark, odd):
    raw = tables.raw_panel(spark, odd)
    got = scan_window(raw, "snapshot_month", None, "2025-03", "2025-03")
    months = {r["m"] for r in got.selectExpr("date_format(snapshot_month, 'yyyy-MM') AS m").distinct().collect()}
    assert months == {"2025-03"}
    assert got.count() == raw.where("date_format(snapshot_month, 'yyyy-MM') = '2025-03'").count()


def test_diff_schemas(spark):
    a = spark.createDataFrame([(1, 2)], "x int, y int")
    b = spark.createDataFrame([(1, 2)], "y int, z int")
    assert diff_schemas(a, b) == {"only_left": ["x"], "only_right": ["z"], "common": ["y"]}


def test_append_usage_rows(spark, sf001, tmp_path):
    priced = usage.priced_calls(tables.llm_calls(spark, sf001), tables.price_list(spark, sf001))
    path = str(tmp_path / "usage")
    usage.append_usage_rows(priced, path)
    usage.append_usage_rows(priced, path)
    assert spark.read.parquet(path).count() == 2 * priced.count()
