"""SimHash near-dedup: 64-bit fingerprints of word shingles, linked through BK-trees.

Two fingerprints with at most ``radius`` differing bits agree on some blocks of
bits, so each fingerprint is sent to one shard per combination of agreeing
blocks. A shard's fingerprints form a BK-tree (children keyed by their Hamming
distance to the parent), and a search follows only the edges whose key lies
within the radius of the distance to the node. Trees grow with the corpus, so
they travel by shuffle instead of a broadcast of all of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.components import connected_components
from propensia.session import materialize

_FRONTIER = 1 << 20


def fingerprint(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: a bit is 1 if set in over half of its shingles' XXH64 hashes."""
    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    n = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        part = hashes[at : at + (1 << 16)]
        ones += np.unpackbits(part.view(np.uint8)).reshape(len(part), 64).sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n).view(np.uint64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, bits): the fingerprint of each whole text as a signed 64-bit number; 0 for no words."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return documents.select("doc_id", "text").mapInArrow(
        hash_batches, f"doc_id {dict(documents.dtypes)['doc_id']}, bits long"
    )


def shard_keys(bits: str, radius: int) -> Column:
    """Keys of the shards of a fingerprint: values of all blocks but ``radius``, for every choice of blocks."""
    n = radius + 3
    edges = [64 * k // n for k in range(n + 1)]
    masks = []
    for left_out in combinations(range(n), radius):
        mask = sum(((1 << edges[k + 1]) - (1 << edges[k])) for k in range(n) if k not in left_out)
        masks.append(mask - (1 << 64) if mask >= 1 << 63 else mask)
    return F.array(*(F.xxhash64(F.lit(k), F.col(bits).bitwiseAND(F.lit(m))) for k, m in enumerate(masks)))


class BKTrees:
    """One BK-tree per shard, built and searched level by level with numpy.

    ``bits`` are distinct within a shard and sorted by shard. The first
    fingerprint of a group is its node; the others go to its children, grouped
    by their distance to it.
    """

    def __init__(self, shard: np.ndarray, bits: np.ndarray):
        self.bits = bits
        n = len(bits)
        first = np.r_[True, shard[1:] != shard[:-1]]
        self.root = np.maximum.accumulate(np.where(first, np.arange(n), 0))
        edges = []
        left, parent = np.flatnonzero(~first), self.root[~first]
        while len(left):
            key = parent * 65 + np.bitwise_count(bits[left] ^ bits[parent])
            order = np.argsort(key, kind="stable")
            left, key = left[order], key[order]
            new = np.r_[True, key[1:] != key[:-1]]
            node = left[new]
            edges.append((key[new], node))
            parent = node[np.cumsum(new) - 1]
            left, parent = left[~new], parent[~new]
        keys, nodes = map(np.concatenate, zip(*edges, strict=True)) if edges else (np.zeros(0, np.int64),) * 2
        order = np.argsort(keys)
        self.keys, self.nodes = keys[order], nodes[order]

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (fingerprint, earlier fingerprint of its shard) at most ``radius`` bits apart, in blocks."""
        stack = [(np.arange(len(self.bits)), self.root)]
        while stack:
            query, node = stack.pop()
            if len(query) > _FRONTIER:
                half = len(query) // 2
                stack += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            apart = np.bitwise_count(self.bits[query] ^ self.bits[node]).astype(np.int64)
            near = (apart <= radius) & (node < query)
            if near.any():
                yield query[near], node[near]
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right") - low
            if total := int(count.sum()):
                at = np.arange(total) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
                stack.append((np.repeat(query, count), self.nodes[at]))


def _forest(trees: BKTrees, radius: int) -> np.ndarray:
    """For each fingerprint the first one of its group; groups are joined block by block."""
    top = np.arange(len(trees.bits))

    def settle() -> None:
        while not np.array_equal(up := top[top], top):
            top[:] = up

    for a, b in trees.within(radius):
        while True:
            x, y = top[a], top[b]
            differ = x != y
            if not differ.any():
                break
            a, b, x, y = a[differ], b[differ], x[differ], y[differ]
            np.minimum.at(top, np.maximum(x, y), np.minimum(x, y))
            settle()
    return top


def fingerprint_links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints with at most ``radius`` differing bits.

    Each shard reports a link from every fingerprint to the first of its group,
    so a large group never expands into all its pairs.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows)
            shard, bits = (table.column(k).to_numpy() for k in (0, 1))
            top = _forest(BKTrees(shard, bits.view(np.uint64)), radius)
            linked = top != np.arange(len(top))
            return pa.record_batch([pa.array(bits[linked]), pa.array(bits[top[linked]])], ["a", "b"])

        held: list[pa.RecordBatch] = []
        for batch in batches:  # sorted by shard: a block ends where a shard ends
            shard = batch.column(0).to_numpy()
            cut = int(np.searchsorted(shard, shard[-1])) if len(shard) else 0
            if held and (cut or len(shard) and held[-1].column(0)[-1].as_py() != shard[0]):
                yield links([*held, batch.slice(0, cut)])
                held = []
            elif cut:
                yield links([batch.slice(0, cut)])
            held.append(batch.slice(cut))
        if held := [x for x in held if x.num_rows]:
            yield links(held)

    sharded = prints.select("bits").distinct().select(F.explode(shard_keys("bits", radius)).alias("shard"), "bits")
    several = sharded.repartition("shard").sortWithinPartitions("shard", "bits")
    return several.mapInArrow(search, "a long, b long")


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, bits, component_id): the smallest doc_id reachable over links of at most ``radius`` bits.

    Texts without words share fingerprint 0. Rows without doc_id take no part;
    rows that repeat a doc_id each get a row.
    """
    prints = materialize(fingerprints(documents.where("doc_id IS NOT NULL"), shingle_words))
    groups = connected_components(fingerprint_links(prints, radius))
    least = prints.groupBy("bits").agg(F.min("doc_id").alias("least"))
    group = F.coalesce("component", "bits")
    least = least.join(groups.withColumnRenamed("node", "bits"), "bits", "left").select("bits", group.alias("group"), "least")
    top = least.groupBy("group").agg(F.min("least").alias("component_id"))
    return prints.join(least.join(top, "group").select("bits", "component_id"), "bits").select("doc_id", "bits", "component_id")


def one_per_group(documents: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """The document with the smallest doc_id of each near-duplicate group, with all its columns.

    A document is known by its doc_id and text: different texts under one doc_id
    count one by one, and so do rows without doc_id, which come last in their group.
    """
    text = F.md5(F.coalesce("text", F.lit("")))
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", text.alias("digest"))
    keyed = documents.select(key.alias("key"), F.struct("*").alias("row"))
    groups = near_duplicate_groups(keyed.select(F.col("key").alias("doc_id"), "row.text"), shingle_words, radius)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    return keyed.join(chosen, "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = near_duplicate_groups(documents)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
