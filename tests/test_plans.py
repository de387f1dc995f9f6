"""Physical-plan properties that matter at scale: partial top-1 before the
curation shuffle, date filters pushed into the Parquet scan, column pruning."""

from propensia.plans import curation, tables


def plan_text(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    utils = df.sparkSession._jvm.org.apache.spark.sql.api.python.PythonSQLUtils
    return utils.explainString(df._jdf.queryExecution(), "formatted")


def test_curation_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(tables.panel(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_window_scan_pushes_the_date_range(spark, sf001):
    text = plan_text(curation.scan_panel_window(spark, sf001))
    assert "PushedFilters" in text and "GreaterThanOrEqual(snapshot_month" in text and "LessThanOrEqual(snapshot_month" in text


def test_no_python_udf_in_scorecard_path(spark, sf001):
    from propensia.plans import scorecard

    text = plan_text(scorecard.woe_transform(spark, sf001))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_months_and_version_reach_the_scans(spark, sf001):
    from propensia.plans import evaluation, tables

    scored = evaluation._scored(spark, sf001, "ccp-2.3", ("2025-11", "2025-12"))
    pushed = [line for line in plan_text(scored).splitlines() if "PushedFilters" in line]
    assert len(pushed) == 2 and all("GreaterThanOrEqual(snapshot_month,2025-11-01)" in line for line in pushed)
    assert any("EqualTo(model_version,ccp-2.3)" in line for line in pushed)
    one, every = tables.panel(spark, sf001, months=["2025-12"]), tables.panel(spark, sf001)
    december = every.where("date_format(snapshot_month, 'yyyy-MM') = '2025-12'")
    assert one.exceptAll(december).count() == 0 and december.exceptAll(one).count() == 0


def test_aliased_report_removes_repeated_records_once(spark, tmp_path, monkeypatch):
    from propensia.plans import scorecard

    rows = [(c, f"2025-0{1 + c % 9}-01", f"2025-10-0{1 + again} 00:00:00", f"R{c}-{again}", c % 2, float(c % 2 * again)) for c in range(40) for again in (0, 1)]
    panel = spark.createDataFrame(rows, "customer_id long, month string, loaded string, ref_code string, cc_conversion_next_1m int, amount double")
    panel.selectExpr(
        "customer_id", "date(month) snapshot_month", "timestamp(loaded) loaded_at", "ref_code", "cc_conversion_next_1m", "amount"
    ).write.parquet(f"{tmp_path}/account_months.parquet")
    read, table_of = [], scorecard.iv_table_of
    monkeypatch.setattr(scorecard, "iv_table_of", lambda rows, *rest: read.append(rows) or table_of(rows, *rest))
    report = {r["feature"]: r["strength"] for r in curation.unalias_report(spark, str(tmp_path)).collect()}
    assert "Window" not in plan_text(read[0]) and read[0].count() == 40
    assert set(report) == {"ref_code", "amount"} and report["amount"] != "useless"
