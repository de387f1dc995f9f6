"""Importance resampling: draw the documents that read most like a target corpus.

Features are runs of consecutive words, hashed into buckets. A document's weight is
the mean log ratio of its features' frequency in the target and in the corpus; the
documents with the highest weight plus Gumbel noise are a sample in proportion to
importance, without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.operators.ordering import ordered_prefix
from propensia.session import scratch_path

# lower-cases A-Z and turns all other ASCII characters but a-z and 0-9 into spaces
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def run_scanner(words: int) -> regex.Pattern:
    """Pattern whose overlapped matches are the runs of up to ``words`` words from each word on.

    Words are parted by single spaces. Each word of a run is a group, the later ones
    with the space before them.
    """
    rest = b""
    for _ in range(words - 1):
        rest = b"(?:( [^ ]++)" + rest + b")?+"
    return regex.compile(rb"(?<![^ ])([^ ]++)" + rest)


def feature_buckets(text: str | None, scanner: regex.Pattern, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of every run: its bytes' CRC-32 modulo ``buckets``."""
    plain = b" ".join((text or "").encode().translate(_LETTERS).split())
    found, n_words = [], 0
    for match in scanner.finditer(plain, overlapped=True):
        code, n_words = 0, n_words + 1
        for word in match.groups():
            if word is None:
                break
            code = crc32(word, code)  # goes on from the shorter run
            found.append(code)
    return n_words, np.array(found, np.uint32) % buckets


def hashed_features(texts: DataFrame, words: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, features) with the buckets of all runs as little-endian numbers of two or four bytes."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = run_scanner(words)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found = [feature_buckets(text.as_py(), scanner, buckets) for text in part.column(1)]
                columns = [part.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([f.astype(kind).tobytes() for _, f in found], pa.binary())]
                yield pa.record_batch(columns, ["doc_id", "n_words", "features"])

    return texts.select("doc_id", "text").mapInArrow(scan, f"doc_id {dict(texts.dtypes)['doc_id']}, n_words long, features binary")


def bucket_counts(features: DataFrame, buckets: int) -> list[int]:
    """Occurrences of each bucket in all rows."""
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in batch.column(0):
                total += np.bincount(np.frombuffer(part.as_buffer(), kind), minlength=buckets)
        yield pa.record_batch([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    counts = [0] * buckets
    for row in features.select("features").mapInArrow(add_up, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def draw_like_target(
    documents: DataFrame, target: DataFrame, percent: int = 25, words: int = 2, buckets: int = 10_000, min_words: int = 20, seed: int = 7
) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of all documents; ``rank`` is null for those not drawn.

    Drawn are ``percent`` of the documents with at least ``min_words`` words. Weights
    and scores are in thousandths, rounded down. Null texts have no words. A row
    without doc_id takes part like any other; rows that share a doc_id share their noise.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "features")
    hashed_features(documents, words, buckets).write.parquet(path)
    features = spark.read.parquet(path)
    own = bucket_counts(features, buckets)
    wanted = bucket_counts(hashed_features(target.select(F.lit(0).alias("doc_id"), "text"), words, buckets), buckets)
    all_own, all_wanted = sum(own) + buckets, sum(wanted) + buckets
    gains = np.array([math.floor(1000 * math.log((t + 1) * all_own / ((s + 1) * all_wanted))) for s, t in zip(own, wanted, strict=True)])
    kind = "<u2" if buckets <= 1 << 16 else "<u4"

    def noise(doc_id: object) -> int:
        h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(f.as_buffer(), kind) for f in batch.column(2)]
            weight = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            score = [w + noise(d) for w, d in zip(weight, batch.column(0).to_pylist(), strict=True)]
            columns = [batch.column(0), batch.column(1), *(pa.array(c, pa.int64()) for c in (map(len, found), weight, score))]
            yield pa.record_batch(columns, ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = features.mapInArrow(weigh, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_features long, weight long, score long")
    short = F.col("n_words") < min_words
    drawn = features.where(~short).count() * percent // 100
    place = ordered_prefix(scored, [], [short, F.col("score").desc(), F.col("doc_id")])
    return place.select("doc_id", "n_features", "weight", "score", F.when(F.col("_pos") < drawn, F.col("_pos") + 1).alias("rank"))


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of ``documents``, drawn by how much they read like ``benchmark``."""
    documents, benchmark = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return draw_like_target(documents, benchmark)
