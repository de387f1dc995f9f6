"""Training-order materialisation: token sequences written to fixed-stride binary shards.

A keyed Feistel permutation gives every sequence a global slot. Slots lie in
shard files in order, each at a multiple of the record size, so training reads
sequentially and resumes at any slot without an index.
"""

from __future__ import annotations

import posixpath
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.tokens import END_ID, ranks_file, word_encoder
from propensia.llm.words import mix
from propensia.session import materialize, scratch_path

_ROUNDS = 6


def permuted_slots(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A keyed permutation of 0..n-1 applied to ``index``.

    A Feistel network permutes the next even power of two; values that fall
    outside are permuted again (cycle-walking) until they lie below ``n``.
    """
    half = np.uint64(max(1, ((max(n, 2) - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(key * 0x9E3779B97F4A7C15 % 2**64))
    out = index.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def sample_dictionary(documents: DataFrame, length: int = 2048, ranks_path: str | None = None, texts: int = 400) -> bytes:
    """A 32 kB zstd dictionary from up to ``texts`` documents, so that single sequences compress well; empty if they are few.

    It only makes the intermediate table and the shuffle smaller.
    """
    encoder = word_encoder(ranks_path or ranks_file())
    sample = b"".join(encoder.encode(row.text or "") for row in documents.select("text").take(texts))
    ids = np.frombuffer(sample, "<u4").astype("<u2")
    rows = [ids[at : at + length].tobytes() for at in range(0, len(ids), length)]
    return zstandard.train_dictionary(32_768, rows, level=6).as_bytes() if len(rows) >= 100 else b""


def token_sequences(
    documents: DataFrame, length: int = 2048, ranks_path: str | None = None, dictionary: bytes = b""
) -> DataFrame:
    """Token ids of all documents joined end to end and cut into sequences: (task, k, ids).

    Every document ends with id 1, null texts are empty, and the last sequence of
    a task is filled up with id 1. ``ids`` holds zstd-compressed little-endian
    16-bit ids, since each sequence is stored and shuffled once. A larger id is an error.
    """
    ranks_path = ranks_path or ranks_file()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = word_encoder(ranks_path), zstandard.ZstdCompressor(6, zstandard.ZstdCompressionDict(dictionary))
        task, k, rest = TaskContext.get().partitionId(), 0, np.zeros(0, "<u2")
        end = np.full(1, END_ID, "<u2")

        def sequences(ids: np.ndarray) -> pa.RecordBatch:
            rows = [packer.compress(row.tobytes()) for row in ids.reshape(-1, length)]
            at = np.arange(k, k + len(rows))
            return pa.record_batch({"task": np.full(len(rows), task, np.int32), "k": at, "ids": pa.array(rows, pa.binary())})

        for batch in batches:
            parts, size = [rest], len(rest)
            for text in batch.column(0):
                ids = np.frombuffer(encoder.encode(text.as_py() or ""), "<u4")
                if ids.max(initial=0) > 0xFFFF:
                    raise ValueError("the vocabulary has ids above 65,535, which do not fit in 16 bits")
                ids = ids.astype("<u2")
                parts += [ids, end]
                size += len(ids) + 1
                if size >= length << 10:
                    joined = np.concatenate(parts)
                    whole = size // length
                    yield sequences(joined[: whole * length])
                    k += whole
                    parts = [joined[whole * length :].copy()]
                    size = len(parts[0])
            rest = np.concatenate(parts)
        if len(rest):
            yield sequences(np.concatenate([rest, np.full(-len(rest) % length, END_ID, "<u2")]))

    return documents.select("text").mapInArrow(cut, "task int, k long, ids binary")


def write_shards(
    sequences: DataFrame, folder: str, length: int = 2048, per_shard: int = 4096, key: int = 1, dictionary: bytes = b""
) -> DataFrame:
    """Write (task, k, ids) to ``folder`` and return one row per sequence.

    Shard s holds slots s * per_shard onwards; a slot's record starts at
    (slot mod per_shard) * length * 2 bytes. A file appears under its name only when
    it is complete, so a repeated task is harmless. Returns slot, task, k, shard,
    byte_offset and ids_crc32 (of the stored bytes).
    """
    sequences = materialize(sequences)
    tasks = sequences.groupBy("task").agg(F.count("*").alias("size"))
    # one row per task that cut sequences, so neither the window nor the broadcast grows with the rows
    before = F.sum("size").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = materialize(tasks.select("task", "size", F.coalesce(before, F.lit(0)).alias("before")))
    total = tasks.agg(F.sum("size")).first()[0] or 0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = permuted_slots(batch.column(0).to_numpy(), total, key)
            yield pa.record_batch([pa.array(slot), pa.array(slot // per_shard), *batch.columns[1:]], ["slot", "shard", "task", "k", "ids"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
        unpacker, attempt = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary)), TaskContext.get().taskAttemptId()
        current, out = None, None

        def close() -> None:
            if out is not None:
                out.close()
                store.move(f"{root}/.{attempt}-{current}", posixpath.join(root, shard_name(current)))

        store.create_dir(root, recursive=True)
        for batch in batches:  # sorted by slot, and each shard lies in one task
            sums = []
            for shard, ids in zip(batch.column(1).to_pylist(), batch.column(4), strict=True):
                if shard != current:
                    close()
                    current, out = shard, store.open_output_stream(f"{root}/.{attempt}-{shard}")
                ids = unpacker.decompress(ids.as_py())
                sums.append(zlib.crc32(ids))
                out.write(ids)
            at = batch.column(0).to_numpy() % per_shard * length * 2
            columns = [batch.column(0), batch.column(2), batch.column(3), batch.column(1), pa.array(at), pa.array(sums, pa.int64())]
            yield pa.record_batch(columns, ["slot", "task", "k", "shard", "byte_offset", "ids_crc32"])
        close()

    numbered = sequences.join(F.broadcast(tasks), "task").select((F.col("before") + F.col("k")).alias("at"), "task", "k", "ids")
    placed = numbered.mapInArrow(place, "slot long, shard long, task int, k long, ids binary")
    ordered = placed.repartitionByRange("shard").sortWithinPartitions("slot")
    return materialize(ordered.mapInArrow(write, "slot long, task int, k long, shard long, byte_offset long, ids_crc32 long"))


def shard_name(shard: int) -> str:
    return f"shard-{shard:06d}.bin"


def read_slots(folder: str, start: int, length: int = 2048, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Token ids of the sequences from slot ``start`` on, in training order."""
    store, root = fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)
    shard, skip = divmod(start, per_shard)
    while store.get_file_info(path := posixpath.join(root, shard_name(shard))).type == fs.FileType.File:
        with store.open_input_file(path) as file:
            file.seek(skip * length * 2)
            while record := file.read(length * 2):
                yield np.frombuffer(record, "<u2")
        shard, skip = shard + 1, 0


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents' token sequences in training order; one row per sequence with its place."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    dictionary = sample_dictionary(documents)
    sequences = token_sequences(documents, dictionary=dictionary)
    return write_shards(sequences, scratch_path(spark, "token-shards"), dictionary=dictionary)
