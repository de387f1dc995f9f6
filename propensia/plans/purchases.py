"""A customer x month panel from raw purchases, ready for the modelling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.functions.columns import month_start, nan_to_null
from propensia.session import scratch_path
from propensia.sources.readers import read_table

LONGEST = 6


def monthly_purchases(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Purchases, amount, active days and returned lines per customer and month.

    Active days are kept as one bit per day of the month. A purchase is an order with a customer and a date; a missing amount counts 0. A
    line counts once in a month, also if its order was delivered twice.
    """
    lines = lineitem.groupBy(F.col("l_orderkey").alias("o_orderkey")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(F.col("l_returnflag") == "R").alias("returned")
    )
    bought = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull())
    key = [F.col("o_custkey").alias("customer_id"), month_start("o_orderdate").alias("month")]
    per_order = bought.groupBy("o_orderkey", *key).agg(
        F.count(F.lit(1)).alias("txn"),
        F.sum(F.coalesce(nan_to_null("o_totalprice"), F.lit(0.0))).alias("amt"),
        F.bit_or(F.expr("shiftleft(1L, day(o_orderdate))")).alias("days"),
    )
    return per_order.join(lines, "o_orderkey", "left").groupBy("customer_id", "month").agg(
        F.sum("txn").alias("txn"),
        F.sum("amt").alias("amt"),
        F.bit_count(F.bit_or("days")).alias("days"),
        F.sum("lines").alias("lines"),
        F.sum("returned").alias("returned"),
    )


def purchase_panel(orders: DataFrame, lineitem: DataFrame, customer: DataFrame) -> DataFrame:
    """One row per customer and month in which the customer bought within six months.

    Each month of purchases adds to the months whose windows hold it, and to the
    month before, where it is the outcome. That takes one grouping by customer and
    month, and never a whole customer history in one place.
    """
    monthly = monthly_purchases(orders, lineitem)
    last = orders.where(F.col("o_custkey").isNotNull()).agg(F.max(month_start("o_orderdate"))).first()[0]
    spread = monthly.select("*", F.explode(F.sequence(F.lit(-1), F.lit(LONGEST - 1))).alias("age"))
    spread = spread.withColumn("snapshot_month", F.add_months("month", F.col("age")))
    spread = spread.where(F.col("snapshot_month") <= F.lit(last).cast("date"))

    def within(months: int, name: str) -> F.Column:
        return F.sum(F.when((F.col("age") >= 0) & (F.col("age") < months), F.col(name)))

    windows = (1, 3, 6)
    panel = spread.groupBy("customer_id", "snapshot_month").agg(
        *(F.coalesce(within(m, "txn"), F.lit(0)).alias(f"txn_count_{m}m") for m in windows),
        *(F.coalesce(within(m, "amt"), F.lit(0.0)).alias(f"total_amt_{m}m") for m in windows),
        F.coalesce(within(1, "days"), F.lit(0)).cast("long").alias("active_days_1m"),
        F.try_divide(within(3, "returned"), within(3, "lines")).alias("return_rate_3m"),
        F.max((F.col("age") == -1).cast("int")).alias("next"),
    )
    segments = customer.groupBy(F.col("c_custkey").alias("customer_id")).agg(F.max("c_mktsegment").alias("segment"))
    return panel.where("txn_count_6m > 0").join(segments, "customer_id", "left").select(
        "customer_id",
        "snapshot_month",
        "segment",
        *(f"{name}_{m}m" for name in ("txn_count", "total_amt") for m in windows),
        "active_days_1m",
        "return_rate_3m",
        F.when(F.col("snapshot_month") < F.lit(last).cast("date"), F.col("next")).alias("buys_next_1m"),
    )


def build_purchase_panel(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trailing purchase activity per customer and month, written to ``out_dir`` and read back."""
    panel = purchase_panel(*(read_table(spark, tables_dir, name) for name in ("orders", "lineitem", "customer")))
    path = out_dir or scratch_path(spark, "purchase-panel")
    panel.write.parquet(path)
    return spark.read.schema(panel.schema).parquet(path)
