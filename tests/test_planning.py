"""Run-design rules and the small jobs around them."""

import pytest

from propensia.plans import profiling, selection
from propensia.plans.curation import default_windows
from propensia.sources.schema import validate_schema


def test_default_windows():
    months = [f"2025-{m:02d}" for m in range(1, 13)]
    train, oot, obs = default_windows(months)
    assert oot == ["2025-11", "2025-12"] and len(train) == 10 and obs == 3
    assert default_windows(["2025-01"]) == ([], ["2025-01"], 1)
    assert default_windows(months[:5])[1] == ["2025-05"]


def test_profile_table_and_funnel(spark, sf001):
    t = profiling.profile_table(spark, sf001).first()
    assert t["columns"] == 56 and t["rows"] > 0
    f = selection.selection_funnel(spark, sf001).collect()
    assert [r["stage"] for r in f] == ["features", "after_hygiene", "after_iv", "after_cluster", "after_importance"]
    assert all(a["n_features"] >= b["n_features"] for a, b in zip(f, f[1:]))


def test_validate_schema():
    cols = ["customer_id", "snapshot_month", "segment"]
    assert validate_schema(cols, ["Customer_ID "], ["segmnt"]) == {"Customer_ID ": "customer_id", "segmnt": None}
    with pytest.raises(ValueError):
        validate_schema(cols, ["segmnt"])


def test_month_rate_windows(spark, sf001):
    rows = {r["month"]: r for r in profiling.month_rate_windows(spark, sf001).collect()}
    assert rows["2025-01"]["window"] == "train" and rows["2025-12"]["window"] == "oot"


def test_write_reports(spark, tmp_path):
    from propensia.sources.sinks import write_reports

    df = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    paths = write_reports({"t": df}, str(tmp_path), "csv")
    back = spark.read.option("header", True).csv(paths[0])
    assert back.count() == 2 and back.columns == ["k", "v"]
