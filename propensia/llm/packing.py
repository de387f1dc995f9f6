"""Packing documents into training windows: best-fit decreasing over token counts."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from propensia.llm.tokens import END_ID, ranks_file, word_encoder

_TASK_BITS = 36
_GROUP_TOKENS = 4 << 20


class OpenWindows:
    """Windows with room left, in a segment tree over their remaining capacity.

    A leaf counts the open windows with exactly that capacity, so the tightest
    window that takes a piece is the first non-empty leaf from its length on.
    """

    def __init__(self, window: int):
        self.window = window
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(window + 1)]
        self.opened = 0

    def _add(self, capacity: int, by: int) -> None:
        node = capacity + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def _tightest(self, length: int) -> int | None:
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node >>= 1
                if node <= 1:
                    return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        return node - self.leaves

    def place(self, length: int) -> tuple[int, int]:
        """Window number and offset for a piece of ``length`` tokens."""
        capacity = self._tightest(length) if length < self.window else None
        if capacity is None:
            capacity, number = self.window, self.opened
            self.opened += 1
        else:
            number = self.open[capacity].pop()
            self._add(capacity, -1)
        if left := capacity - length:
            self.open[left].append(number)
            self._add(left, 1)
        return number, self.window - capacity


def pack_documents(
    documents: DataFrame, window: int = 2048, ranks_path: str | None = None, with_ids: bool = True
) -> DataFrame:
    """Pieces of all documents with their place in windows of at most ``window`` tokens.

    A document's ids end with id 1; a null text is empty. Documents longer than a
    window are cut into full windows and a rest. Each task packs its documents'
    pieces, a few million tokens at a time and longest first, and keeps its open
    windows from one group to the next, so memory stays bounded and no token is
    shuffled. ``ids`` holds each piece's token ids; a window's sequence is its
    pieces in the order of ``offset``. Rows that repeat a doc_id are packed each.
    """
    ranks_path = ranks_path or ranks_file()
    doc_type = dict(documents.dtypes)["doc_id"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = word_encoder(ranks_path), OpenWindows(window)
        task = TaskContext.get().partitionId() << _TASK_BITS
        end = END_ID.to_bytes(4, "little")

        def placed(docs: list, texts: list[bytes]) -> pa.RecordBatch:
            sizes = np.array([len(t) // 4 for t in texts])
            pieces = -(-sizes // window)
            doc = np.repeat(np.arange(len(texts)), pieces)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * window
            length = np.minimum(sizes[doc] - start, window)
            number, offset = np.zeros(len(doc), np.int64), np.zeros(len(doc), np.int64)
            for k in np.argsort(-length, kind="stable").tolist():
                number[k], offset[k] = windows.place(int(length[k]))
            parts = [texts[d][4 * s : 4 * (s + n)] for d, s, n in zip(doc.tolist(), start.tolist(), length.tolist(), strict=True)]
            columns = {
                "doc_id": pa.array([docs[d] for d in doc.tolist()], docs_type),
                "start": start,
                "length": length,
                "ids_crc32": np.array([zlib.crc32(p) for p in parts], np.int64),
                "doc_tokens": sizes[doc],
                "sequence_id": number + task,
                "offset": offset,
            }
            if with_ids:
                ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                columns["ids"] = pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(parts), np.int32))
            return pa.record_batch(columns)

        docs, texts, held = [], [], 0
        for batch in batches:
            docs_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = encoder.encode(text.as_py() or "") + end
                docs.append(doc)
                texts.append(ids)
                held += len(ids) // 4
                if held >= _GROUP_TOKENS:
                    yield placed(docs, texts)
                    docs, texts, held = [], [], 0
        if docs:
            yield placed(docs, texts)

    schema = f"doc_id {doc_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", "text").mapInArrow(pack, schema + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 2048 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), with_ids=False)
