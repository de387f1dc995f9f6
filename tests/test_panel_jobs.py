"""Laws of the panel jobs: curation, sampling, fingerprint, aliases, folds."""

import pytest
from pyspark.sql import functions as F

from propensia.plans import curation, modelling, tables
from propensia.plans.curation import build_alias_map, fingerprint, sample_rows
from tests import brute


def test_curated_panel_keeps_latest_load(spark, odd):
    p = tables.panel(spark, odd)
    assert p.count() == p.select("customer_id", F.trunc("snapshot_month", "month")).distinct().count()
    assert p.count() == len(brute.panel(odd))


def test_ingest_is_idempotent_with_repeats(spark, odd, tmp_path):
    raw = tables.raw_panel(spark, odd)
    once = curation.curate_deliveries(raw)
    twice = curation.curate_deliveries(raw.unionByName(raw))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    upserted = curation.upsert_panel(once, raw)
    assert upserted.exceptAll(once).count() == 0


def test_sample_rows_is_repeatable_and_partition_free(spark, sf001):
    p = tables.panel(spark, sf001)
    a = sample_rows(p, 500, 42, ["customer_id", "snapshot_month"]).select("customer_id", "snapshot_month").collect()
    b = sample_rows(p.repartition(13), 500, 42, ["customer_id", "snapshot_month"]).select("customer_id", "snapshot_month").collect()
    c = sample_rows(p, 500, 7, ["customer_id", "snapshot_month"]).select("customer_id", "snapshot_month").collect()
    assert len(a) == 500 and sorted(a) == sorted(b) and sorted(a) != sorted(c)
    assert sample_rows(p, 10**9, 42, ["customer_id", "snapshot_month"]).count() == p.count()


def test_fingerprint_laws(spark, odd):
    p = tables.panel(spark, odd)
    d1 = fingerprint(p).first()
    d2 = fingerprint(p.repartition(7).orderBy(F.rand(3))).first()
    assert d1 == d2
    one_less = fingerprint(p.limit(p.count() - 1)).first()
    assert one_less["digest"] != d1["digest"]
    changed = fingerprint(p.withColumn("segment", F.when(F.col("segment").isNull(), F.lit("")).otherwise(F.col("segment")))).first()
    assert changed["digest"] != d1["digest"]


def test_alias_map_round_trip(spark, sf001):
    raw = tables.raw_panel(spark, sf001)
    amap = build_alias_map(raw.columns, "cc_conversion_next_1m", "snapshot_month", "customer_id")
    assert len(set(amap.forward.values())) == len(raw.columns)
    assert amap.unalias([amap.forward[c] for c in raw.columns]) == raw.columns
    with pytest.raises(ValueError):
        build_alias_map(raw.columns, "missing_target")


def test_schema_check_resolution(spark, sf001):
    rows = {r["requested"]: r for r in curation.schema_check(spark, sf001).collect()}
    assert rows["cc_conversion_next_1m"]["how"] == "exact"
    assert rows["CUSTOMER_ID"]["resolved"] == "customer_id"
    assert rows["segmnt"]["how"] == "missing" and "segment" in rows["segmnt"]["suggestions"]


def test_group_folds_laws(spark, sf001):
    folds = modelling.group_folds(spark, sf001).toPandas()
    assert folds.customer_id.is_unique
    rows = brute.labelled_train(brute.panel(sf001))
    sizes = rows.groupby("customer_id").size()
    per_fold = rows.merge(folds, on="customer_id").groupby("fold").size()
    assert len(per_fold) == 5
    assert per_fold.max() - per_fold.min() <= sizes.max()
    again = modelling.group_folds(spark, sf001).toPandas()
    assert folds.sort_values("customer_id").fold.tolist() == again.sort_values("customer_id").fold.tolist()


def test_stratified_folds_laws(spark, sf001):
    f = modelling.stratified_folds(spark, sf001).toPandas()
    for _, part in f.groupby("y"):
        counts = part.fold.value_counts()
        assert counts.max() - counts.min() <= 1
    assert set(f.fold) == set(range(5))


def test_split_by_date_law(spark, odd):
    rows = {r["side"]: r for r in curation.split_by_date(spark, odd).collect()}
    assert sum(r["rows"] for r in rows.values()) == len(brute.panel(odd))


def test_cleaning_fit_on_empty_rows(spark, sf001):
    from propensia.plans.cleaning import fit_cleaning
    from propensia.plans.panel import feature_columns

    p = tables.panel(spark, sf001)
    num, cat = feature_columns(p)
    st = fit_cleaning(p.where("1 = 0"), num, cat)
    assert st.bounds == {} and all(st.fills[c] == 0.0 for c in num) and all(st.fills[c] == "_missing_" for c in cat)


def test_ingest_panel_upserts_into_versions(spark, odd, tmp_path):
    out = str(tmp_path / "panel")
    first = curation.ingest_panel(spark, odd, out)
    second = curation.ingest_panel(spark, odd, out)
    assert first.count() == second.count()
    assert second.exceptAll(first).count() == 0
    assert curation.committed_versions(spark, f"{out}/curated") == [1, 2]
    q = spark.read.parquet(f"{out}/quarantine/version=2")
    assert q.count() == tables.raw_panel(spark, odd).where("snapshot_month IS NULL").count()
