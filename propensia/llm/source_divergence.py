"""Source divergence audit: how far the sources of a language are from each other, and which terms set each apart.

A term's share in a source or language is its smoothed frequency in billionths.
Which terms can be among a source's most typical ones is known before any total
is: a term that is more frequent in the source, rarer in the language and earlier
in byte order than another one always ranks above it. Each partition so keeps the
skyband, the terms that fewer than ``top`` others dominate in this way, and only
these few are ranked by their exact shares.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from itertools import islice
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.words import mix, text_slices
from propensia.session import materialize

_NO_LETTERS = np.array([b < 0x80 and not chr(b).isalpha() for b in range(256)])
_TILE = 64
_CELLS = 200_000


def term_counts(documents: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that hold it, several rows each.

    A term is a run of ASCII letters and non-ASCII characters; A-Z are lower-cased.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, words in text_slices(batch.column(2), lower=True, gaps=_NO_LETTERS):
                if not len(words.hashes):
                    continue
                groups = pa.StructArray.from_arrays([batch.column(k).slice(at, end - at) for k in (0, 1)], ["lang", "source"])
                codes = pd.factorize(pd.Series(list(zip(*(c.to_pylist() for c in groups.flatten()), strict=True)), dtype=object))[0]
                doc = np.repeat(np.arange(end - at, dtype=np.uint64), np.diff(words.first))
                _, one, n = np.unique(words.hashes ^ mix(doc), return_index=True, return_counts=True)
                code = codes[doc[one].astype(np.int64)].astype(np.uint64)
                _, first, same = np.unique(words.hashes[one] ^ mix(code), return_index=True, return_inverse=True)
                word = one[first]
                size = words.ends[word] - words.starts[word]
                offsets = np.r_[0, np.cumsum(size)]
                taken = np.arange(offsets[-1]) + np.repeat(words.starts[word] - offsets[:-1], size)
                terms = pa.LargeStringArray.from_buffers(len(word), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(words.data[taken]))
                rows = pa.array(doc[word].astype(np.int64))
                yield pa.record_batch(
                    [*(c.take(rows) for c in groups.flatten()), terms.cast(pa.string()), pa.array(np.bincount(same, n).astype(np.int64)), pa.array(np.bincount(same))],
                    ["lang", "source", "term", "n", "docs"],
                )

    texts = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    return texts.mapInArrow(count, "lang string, source string, term string, n long, docs long")


def frequent_terms(documents: DataFrame, min_docs: int) -> DataFrame:
    """(lang, source, term, n, lang_n) of the terms in at least ``min_docs`` documents of their language."""
    counts = term_counts(documents).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    whole = Window.partitionBy("lang", "term")
    counts = counts.withColumns({"lang_n": F.sum("n").over(whole), "lang_docs": F.sum("docs").over(whole)})
    return counts.where(F.col("lang_docs") >= min_docs).select("lang", "source", "term", "n", "lang_n")


def skyband(counts: DataFrame, depth: int) -> DataFrame:
    """The rows of each partition that fewer than ``depth`` others of their lang and source dominate.

    A term dominates another one if its ``n`` is no lower, its ``lang_n`` no higher
    and it is earlier in UTF-8 order.
    """

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, band = None, []  # (lang_n, term) of the group's kept rows, by lang_n
        for batch in batches:
            kept = []
            for row, (lang, source, term, lang_n) in enumerate(zip(*(batch[c].to_pylist() for c in ("lang", "source", "term", "lang_n")), strict=True)):
                if group != (lang, source):
                    group, band = (lang, source), []
                # rows come by falling n, so every term that dominates this one has been seen
                rivals = islice(band, bisect_right(band, lang_n, key=itemgetter(0)))
                if sum(1 for _ in islice((0 for _, other in rivals if other < term), depth)) < depth:
                    insort(band, (lang_n, term))
                    kept.append(row)
            yield batch.take(pa.array(kept, pa.int64()))

    order = ["lang", "source", F.col("n").desc(), "lang_n", "term"]
    return counts.sortWithinPartitions(*order).mapInArrow(keep, counts.schema)


def share(n: str | int, total: str, terms: str) -> Column:
    """Smoothed share in billionths, rounded down, plus 1; decimals keep it exact at any size."""
    return F.expr(f"1 + (1000000000 * (CAST({n} AS DECIMAL(20, 0)) + 5)) DIV ({total} + 5 * {terms})")


def typical_terms(counts: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """(lang, source, item, value): terms with a higher share in the source than in the language, at most ``top`` each."""
    values = skyband(counts, top).join(groups, ["lang", "source"]).select(
        "lang", "source", F.col("term").alias("item"), (share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).alias("value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return values.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def source_distances(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): summed differences of all terms' shares between each two sources of a language.

    Terms are spread over tasks by hash, and sources over tiles of 64, so that a task
    holds a small table of shares whatever the number of terms and sources.
    """
    place = Window.partitionBy("lang").orderBy("source")
    spread = counts.count() // _CELLS + 1
    groups = materialize(groups.select(
        "lang", "source", "terms", "total", F.when(F.col("terms") > 0, share(0, "total", "terms")).otherwise(0).alias("base"),
        (F.row_number().over(place) - 1).alias("at"), F.count("*").over(Window.partitionBy("lang")).alias("sources"),
    ))
    cells = counts.join(groups, ["lang", "source"]).select(
        "lang", "sources", "at", "term", share("n", "total", "terms").alias("share"), F.expr(f"pmod(xxhash64(term), {spread})").alias("part")
    )
    bases = groups.where("terms > 0").select(  # the share of terms that a source lacks, for every part
        "lang", "sources", "at", F.lit(None).cast("string").alias("term"), F.col("base").alias("share"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long"))).alias("part")
    )
    tile = F.floor(F.col("at") / _TILE)
    other = F.explode(F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / _TILE).cast("int")))
    tiled = cells.union(bases).withColumn("other", other).withColumns({"low": F.least(tile, "other"), "high": F.greatest(tile, "other")})

    def differences(rows: pd.DataFrame) -> pd.DataFrame:
        missing = rows.term.isna()
        base = rows[missing].sort_values("at")
        column = np.searchsorted(base["at"], rows["at"][~missing])
        line, terms = pd.factorize(rows.term[~missing])
        shares = np.tile(base.share.to_numpy(), (len(terms), 1))
        shares[line, column] = rows.share[~missing]
        at, low = base["at"].to_numpy(), int(rows.low.iloc[0])
        left = np.flatnonzero(at // _TILE == low)
        right = np.arange(len(at)) if rows.high.iloc[0] == low else np.flatnonzero(at // _TILE != low)
        sums = [np.abs(shares[:, right] - shares[:, [k]]).sum(0) for k in left]
        a, b = np.repeat(at[left], len(right)), np.tile(at[right], len(left))
        out = pd.DataFrame({"lang": rows.lang.iloc[0], "a": a, "b": b, "value": np.concatenate(sums), "seen": len(terms)})
        return out[out.a < out.b]

    parts = tiled.groupBy("lang", "low", "high", "part").applyInPandas(differences, "lang string, a int, b int, value long, seen long")
    sums = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("seen").alias("seen"))
    one, two = (groups.select("lang", F.col("source").alias(source), "terms", F.col("base").alias(f"base_{at}"), F.col("at").alias(at)) for source, at in (("source", "a"), ("item", "b")))
    pairs = one.join(two.drop("terms"), "lang").where("a < b").join(sums, ["lang", "a", "b"], "left")
    unseen = (F.col("terms") - F.coalesce("seen", F.lit(0))) * F.abs(F.col("base_a") - F.col("base_b"))
    pairs = pairs.select("lang", "source", "item", (F.coalesce("value", F.lit(0)) + unseen).alias("value"))
    pairs = pairs.union(pairs.select("lang", F.col("item"), F.col("source"), "value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return pairs.withColumn("rank", F.row_number().over(order))


def divergence_report(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` lists the language's other sources, the most different one first;
    part ``term`` the terms most typical of the source. Only terms in at least
    ``min_docs`` documents of the language count. Null texts, languages and sources
    are read as empty; every row is a document, repeated ones too.
    """
    counts = materialize(frequent_terms(documents, min_docs))
    seen = documents.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = counts.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_distinct("term").alias("terms"))
    groups = seen.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    parts = {"pair": source_distances(counts, groups), "term": typical_terms(counts, groups, top)}
    pair, term = (rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, rows in parts.items())
    return pair.union(term)


def source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distances between the sources of each language in ``documents``, and each source's typical terms."""
    return divergence_report(spark.read.parquet(f"{tables_dir}/documents.parquet"))
