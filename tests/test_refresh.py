"""The published panel: equal to a full load, and only changed months are written."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from propensia.plans import refresh, tables
from propensia.plans.curation import curate_deliveries


def _files(base, version):
    return {r["month"]: sorted(p.name for p in Path(r["folder"].removeprefix("file:")).iterdir()) for r in version.collect()}


def test_refresh_equals_a_full_load(spark, odd, tmp_path):
    raw = tables.raw_panel(spark, odd)
    early = F.coalesce(F.col("loaded_at") < F.lit("2025-12-01").cast("timestamp_ntz"), F.lit(False))
    base = str(tmp_path / "panel")
    refresh.refresh(raw.where(early), base)
    first = refresh.panel_version(spark, base)
    first_rows = refresh.read_published(first, raw)
    report = {r["month"]: r for r in refresh.refresh(raw.where(~early), base).collect()}

    old = {(r["customer_id"], r["snapshot_month"]): r for r in curate_deliveries(raw.where(early)).collect()}
    new = {(r["customer_id"], r["snapshot_month"]): r for r in curate_deliveries(raw).collect()}
    latest = refresh.panel_version(spark, base)
    got = refresh.read_published(latest, raw)
    full = curate_deliveries(raw)
    assert got.exceptAll(full).count() == 0 and full.exceptAll(got).count() == 0
    assert first_rows.count() == len(old)
    for month, r in report.items():
        of = [k for k in new if f"{k[1]:%Y-%m}" == month]
        pairs = [(old[k], new[k]) for k in of if k in old and old[k] != new[k]]
        names = sorted({c for a, b in pairs for c in raw.columns if a[c] != b[c]})
        assert (r["rows_after"], r["added"], r["changed"]) == (len(of), sum(k not in old for k in of), len(pairs))
        assert r["rows_before"] + r["added"] == r["rows_after"] and r["changed_columns"] == names
        assert r["rewritten"] == (r["added"] + r["changed"] > 0)
    before, after = _files(base, first), _files(base, latest)
    assert all(before[m] == after[m] for m in before if not report[m]["rewritten"])

    again = refresh.refresh(raw.where(~early), base).collect()
    assert not any(r["rewritten"] for r in again) and _files(base, refresh.panel_version(spark, base)) == after


def test_a_changed_value_is_traced_to_month_and_column(spark, sf001):
    panel = tables.panel(spark, sf001).where("snapshot_month < '2025-04-01'").select("customer_id", "snapshot_month", "segment", "net_flow_1m")
    one = panel.where("snapshot_month = '2025-02-01' and net_flow_1m is not null").first()["customer_id"]
    hit = (F.col("customer_id") == one) & (F.col("snapshot_month") == "2025-02-01")
    other = panel.withColumn("net_flow_1m", F.when(hit, F.col("net_flow_1m") + 1).otherwise(F.col("net_flow_1m")))
    a, b, shuffled = (refresh.column_digests(x) for x in (panel, other, panel.repartition(7)))
    assert [tuple(r) for r in refresh.differing_columns(a, b).collect()] == [("2025-02", "net_flow_1m")]
    assert refresh.root_digest(a) == refresh.root_digest(shuffled) != refresh.root_digest(b)


def test_a_failed_refresh_keeps_the_published_version(spark, odd, tmp_path, monkeypatch):
    raw, base = tables.raw_panel(spark, odd), str(tmp_path / "panel")
    refresh.refresh(raw.where("loaded_at < '2025-06-01'"), base)
    rows = refresh.read_published(refresh.panel_version(spark, base), raw).count()

    def fail(*_):
        raise RuntimeError("lost")

    monkeypatch.setattr(refresh, "column_digests", fail)
    with pytest.raises(RuntimeError):
        refresh.refresh(raw, base)
    assert refresh.read_published(refresh.panel_version(spark, base), raw).count() == rows
