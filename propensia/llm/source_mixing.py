"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson number of times whose mean is its source's
target repetition rate. The number comes from inverting the distribution at a
hash of (seed, doc_id), so a rerun gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.session import materialize

BROADCAST_SOURCES = 100_000
_LARGEST_MEAN = 16.0


def source_rates(documents: DataFrame, targets: DataFrame | None = None, exponent: float = 0.7) -> DataFrame:
    """Mean repetitions per source (source, rate, parts, cdf) that reach the target weights.

    ``targets`` has (source, weight); sources absent from it, or with a weight that
    is null or not above 0, get none. Without it, a source of size s weighs
    s ** ``exponent``, which raises small sources. Sizes are characters of text,
    and the mixture keeps the corpus size. A null source is a source of its own.
    A rate above 16 is split into ``parts`` equal Poisson draws, whose sum has
    the same distribution; ``cdf`` holds the distribution of one draw.
    """
    sizes = documents.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1.0).alias("size"))
    if targets is None:
        weighted = sizes.withColumn("weight", F.pow("size", F.lit(exponent)))
    else:
        wanted = targets.where("weight > 0").groupBy(F.col("source").alias("wanted")).agg(F.sum("weight").alias("weight"))
        weighted = sizes.join(wanted, F.col("source").eqNullSafe(F.col("wanted"))).drop("wanted")
    weighted = materialize(weighted)
    total = weighted.agg(F.sum("weight")).first()[0] or 1.0
    size = sizes.agg(F.sum("size")).first()[0] or 0.0
    rates = weighted.withColumn("rate", F.lit(size / total) * F.col("weight") / F.col("size"))
    rates = rates.withColumn("parts", F.ceil(F.col("rate") / _LARGEST_MEAN).cast("int"))
    # 80 terms leave less than 1e-30 beyond them at a mean of 16
    cdf = """
      aggregate(sequence(1, 80), struct(exp(-rate / parts) AS term, array(exp(-rate / parts)) AS sums),
        (a, k) -> struct(a.term * rate / parts / k AS term,
                         concat(a.sums, array(element_at(a.sums, -1) + a.term * rate / parts / k)) AS sums),
        a -> a.sums)"""
    return materialize(rates.select("source", "rate", "parts", F.expr(cdf).alias("cdf")))


def mix_sources(
    documents: DataFrame, targets: DataFrame | None = None, exponent: float = 0.7, seed: int = 20
) -> DataFrame:
    """(row, copy): each document as often as drawn, in a random global order.

    ``row`` is the input row as a struct, ``copy`` counts its repetitions from 0.
    Rows that repeat a doc_id are drawn alike; rows without one are drawn by their
    text. Empty texts take part.
    """
    rates = source_rates(documents, targets, exponent).withColumnRenamed("source", "of")
    if rates.count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    by_text = F.xxhash64("text").cast(documents.schema["doc_id"].dataType)
    rows = documents.select(F.coalesce("doc_id", by_text).alias("drawn_by"), "source", F.struct("*").alias("row"))
    drawn = rows.join(rates, F.col("source").eqNullSafe(F.col("of")))
    uniform = "(shiftrightunsigned(xxhash64({seed}, drawn_by, j), 11) + 0.5D) / 9007199254740992D"
    times = f"""
      aggregate(sequence(1, parts), 0, (n, j) ->
        n + transform(array({uniform.format(seed=seed)}), u -> size(filter(cdf, c -> c < u)))[0])"""
    copies = drawn.select("drawn_by", "row", F.expr(times).alias("times")).where("times > 0")
    copies = copies.select("drawn_by", "row", F.explode(F.sequence(F.lit(0), F.col("times") - 1)).alias("copy"))
    order = F.xxhash64(F.lit(seed + 1), "drawn_by", "copy")
    shuffled = copies.select("row", "copy", order.alias("place")).repartition("place").sortWithinPartitions("place")
    return shuffled.select("row", "copy")


def mixed_documents(documents: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """The mixture with the columns of the documents."""
    return mix_sources(documents, targets).select("row.*")


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture of all documents: doc_id, source, copy and text in training order."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(documents).select("row.doc_id", "row.source", "copy", "row.text")
