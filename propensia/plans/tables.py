"""Loading the input tables of a tables folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from propensia.plans.panel import DEFAULT_SPEC, PanelSpec, curated_panel, in_months
from propensia.session import materialize
from propensia.sources.readers import read_table


def raw_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "account_months")


def panel(
    spark: SparkSession, tables_dir: str, spec: PanelSpec = DEFAULT_SPEC, months: Sequence[str] | None = None
) -> DataFrame:
    """The curated panel P of a tables folder, or only some of its months.

    A month is part of the panel's key, so the filter applies to the raw records:
    it reaches the scan, and other months are never shuffled.
    """
    raw = raw_panel(spark, tables_dir)
    return curated_panel(raw if months is None else in_months(raw, months, spec), spec)


def curated(
    spark: SparkSession,
    tables_dir: str,
    spec: PanelSpec = DEFAULT_SPEC,
    months: Sequence[str] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """The months and columns of P that a job reads in several passes, checkpointed.

    Later passes read files instead of repeating the de-duplication shuffle, and a
    lost executor does not replay it. Jobs with a single pass use :func:`panel`.
    """
    rows = panel(spark, tables_dir, spec, months)
    return materialize(rows if columns is None else rows.select(*columns))


def score_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "score_log")


def llm_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "llm_calls")


def trial_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trial_log")


def price_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_list")
