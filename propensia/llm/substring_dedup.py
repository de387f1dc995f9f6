"""Substring dedup: remove passages of 50 words that stand in an earlier document.

Windows are routed by content: each window of ``window`` words belongs to the
smallest hash of the 16-word runs inside it (its anchor), so equal windows meet.
Consecutive windows with one anchor form a fragment. Fragments whose anchor
several documents share are indexed per shard in an FM-index: a
Burrows-Wheeler transform held in a wavelet matrix of packed bits. Backward search then
finds the matches of each fragment that start in an earlier document. Anchors with
more different text than an index should hold are matched window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.words import mix, range_hashes, sliding_min, text_slices
from propensia.session import materialize, scratch_path

_RUN = 16
_BLOCK_WORDS = 1_000_000


def fragments(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, start, size, anchor, content): runs of windows with one anchor, ``size`` words from word ``start``."""
    run = min(_RUN, window)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, words in text_slices(batch.column(1)):
                n = len(words.hashes)
                if n < window:
                    continue
                doc = np.repeat(np.arange(at, end), np.diff(words.first))
                begin = np.arange(n - run + 1)
                least = sliding_min(range_hashes(words.hashes, begin, begin + run), window - run + 1)
                start = np.flatnonzero(doc[: n - window + 1] == doc[window - 1 :])
                if not len(start):
                    continue
                anchor = least[start]
                new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(start) != 1)])
                first, last = start[new], start[np.r_[new[1:], len(start)] - 1] + window
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(doc[first])),
                        pa.array((first - words.first[doc[first] - at]).astype(np.int32)),
                        pa.array((last - first).astype(np.int32)),
                        pa.array(anchor[new].view(np.int64)),
                        pa.array(range_hashes(words.hashes, first, last).view(np.int64)),
                    ],
                    ["doc_id", "start", "size", "anchor", "content"],
                )

    return documents.select("doc_id", "text").mapInArrow(
        find, "doc_id long, start int, size int, anchor long, content long"
    )


class FMIndex:
    """FM-index over integer words, for patterns of up to ``depth`` words.

    ``text`` holds symbols from 1 on and 0 between its parts. The transform is
    stored as a wavelet matrix: one packed bit vector per bit of a symbol, with
    counts before each 64-bit block. ``doc_of`` gives the document of each
    position; ``earliest`` answers the smallest one in a range of suffixes.
    """

    def __init__(self, text: np.ndarray, doc_of: np.ndarray, depth: int):
        n = len(text)
        rank, span = text.astype(np.int64), 1
        order = np.argsort(rank, kind="stable")
        while span < depth:  # suffixes ordered by their first `depth` words
            after = np.zeros(n, np.int64)
            after[: max(n - span, 0)] = rank[span:] + 1
            key = rank * (n + int(rank.max()) + 2) + after
            order = np.argsort(key, kind="stable")
            rank = np.zeros(n, np.int64)
            rank[order] = np.cumsum(np.r_[0, np.diff(key[order]) != 0])
            span *= 2
            if rank[order[-1]] == n - 1:
                break
        symbols = text[order - 1]
        self.levels = max(1, int(text.max()).bit_length())
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        self.blocks, self.counts, self.zeros = [], [], []
        for level in reversed(range(self.levels)):
            bit = (symbols >> level) & 1
            packed = np.packbits(np.r_[bit, np.zeros(-n % 64 + 64, bit.dtype)].astype(np.uint8), bitorder="little").view(np.uint64)
            self.blocks.append(packed)
            self.counts.append(np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            self.zeros.append(n - int(bit.sum()))
            symbols = np.concatenate([symbols[bit == 0], symbols[bit == 1]])
        every = np.arange(len(self.first) - 1)
        self.first = self.first[:-1] - self._descend(every, np.zeros(len(every), np.int64))
        self.minima = [doc_of[order]]
        while 2 << (len(self.minima) - 1) <= n:
            last, half = self.minima[-1], 1 << (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for k in range(self.levels):
            block = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = self.counts[k][block] + np.bitwise_count(self.blocks[k][block] & below)
            at = np.where((symbol >> (self.levels - 1 - k)) & 1, self.zeros[k] + ones, at - ones)
        return at

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix ranges of the patterns with ``symbol`` put in front: one step of backward search."""
        both = self._descend(np.r_[symbol, symbol], np.r_[low, high]) + np.r_[self.first[symbol], self.first[symbol]]
        return both[: len(low)], both[len(low) :]

    def earliest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Smallest document in each non-empty range of suffixes."""
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.empty(len(low), self.minima[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out


def earlier_matches(text: np.ndarray, start: np.ndarray, end: np.ndarray, doc: np.ndarray, window: int) -> list[np.ndarray]:
    """Ranges of at least ``window`` words of each part that also occur in a part of an earlier document.

    Parts are ``text[start:end]``, with 0 between them. Returns arrays (part, from,
    to) for the maximal ranges.
    """
    doc_of = np.repeat(doc, end - start + 1)
    index = FMIndex(text, doc_of, min(int((end - start).max()), 2 * window))

    def reach(part: np.ndarray, to: np.ndarray, floor: np.ndarray) -> np.ndarray:
        """How far left the match that ends at ``to`` goes, down to ``floor``."""
        at = to.copy()
        live = np.flatnonzero(at > floor)
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(text), np.int64)
        while len(live):
            low, high = index.extend(text[at[live] - 1], low, high)
            ok = high > low
            ok[ok] = index.earliest(low[ok], high[ok]) < doc[part[live[ok]]]
            live, low, high = live[ok], low[ok], high[ok]
            at[live] -= 1
            more = at[live] > floor[live]
            live, low, high = live[more], low[more], high[more]
        return at

    # all windows of a part hold the words from the last one's start to the first one's end,
    # if it has any: a part of more than two windows (periodic text) has none
    part = np.arange(len(start))
    part = part[(end - start > 2 * window) | (reach(part, start + window, end - window) == end - window)]
    left = reach(part, end[part], np.maximum(start, end - 2 * window)[part])
    long = end[part] - left >= window
    found = [part[long], left[long], end[part[long]]]
    # windows that hold the word before `left` are looked up one by one
    count = np.minimum(left, end[part] - window + 1) - start[part]
    part = np.repeat(part, count)
    low = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count) + start[part]
    # periodic text repeats its windows: equal ones of a part are looked up once
    content = range_hashes(mix(text.view(np.uint64)), low, low + window) ^ mix(part.view(np.uint64))
    _, one, same = np.unique(content, return_index=True, return_inverse=True)
    hit = (reach(part[one], low[one] + window, low[one]) == low[one])[same]
    part, low = part[hit], low[hit]
    new = np.r_[True, (np.diff(part) != 0) | (np.diff(low) != 1)][: len(low)]
    last = np.r_[new[1:], True][: len(low)]
    return [np.r_[a, b] for a, b in zip(found, (part[new], low[new], low[last] + window), strict=True)]


def crowded_matches(windows: DataFrame, window: int) -> DataFrame:
    """(anchor, content, low, high) of the windows (anchor, content, low, hash, doc_id) that an earlier document has too."""
    windows = materialize(windows)
    firsts = windows.groupBy("hash").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
    later = windows.join(firsts.where("first_doc < last_doc"), "hash").where("doc_id > first_doc")
    return later.select("anchor", "content", "low", (F.col("low") + window).alias("high"))


def repeated_ranges(documents: DataFrame, window: int = 50, block_words: int = _BLOCK_WORDS) -> DataFrame:
    """(doc_id, ranges): word ranges [start, end) covered by windows that also start in an earlier document.

    An index holds about ``block_words`` words. An anchor whose different contents
    have more, such as a notice in a third of all documents, is crowded: its windows
    are spread by their own hashes instead, so no task gathers them.
    """
    doc_type = dict(documents.dtypes)["doc_id"]
    documents = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    path = scratch_path(documents.sparkSession, "fragments")
    fragments(documents, window).write.parquet(path)  # smaller than a checkpoint
    every = documents.sparkSession.read.parquet(path)
    anchors = every.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = materialize(every.join(anchors.where("low < high").select("anchor"), "anchor"))
    contents = materialize(shared.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "size")).alias("first")))
    # where an anchor has one content only, no other text can match it
    several = contents.groupBy("anchor").agg(F.count("*").alias("n"), F.sum("first.size").alias("words")).where("n > 1")

    def read(anchors: DataFrame, reader: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        wanted = contents.join(anchors.select("anchor"), "anchor").groupBy("first.doc_id").agg(
            F.collect_list(F.struct("first.start", "first.size", "anchor", "content")).alias("parts")
        )
        return documents.join(wanted, "doc_id").mapInArrow(reader, f"anchor long, content long, doc_id long, {schema}")

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[pa.Array], np.ndarray, np.ndarray]]:
        """Word hashes of some texts, and their wanted parts: (anchor, content, doc_id), first word and size."""
        for batch in batches:
            for at, end, words in text_slices(batch.column(1)):
                parts = batch.column(2).slice(at, end - at)
                row = np.repeat(np.arange(end - at), parts.value_lengths().to_numpy())
                start, size, anchor, content = (x.to_numpy() for x in parts.flatten().flatten())
                first = words.first[row] + start
                # where rows share a doc_id, a part is read from the text that holds it
                own = first + size <= words.first[row + 1]
                own[own] = range_hashes(words.hashes, first[own], (first + size)[own]).view(np.int64) == content[own]
                ids = batch.column(0).slice(at, end - at).take(pa.array(row[own]))
                yield words.hashes, [pa.array(anchor[own]), pa.array(content[own]), ids], first[own], size[own]

    def read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, keys, first, size in located(batches):
            ends = np.r_[0, np.cumsum(size)].astype(np.int32)
            taken = np.arange(ends[-1]) - np.repeat(ends[:-1], size) + np.repeat(first, size)
            symbols = (hashes[taken] & np.uint64(0x7FFFFFFF)).astype(np.int32)
            yield pa.record_batch([*keys, pa.ListArray.from_arrays(ends, symbols)], ["anchor", "content", "doc_id", "words"])

    def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, keys, first, size in located(batches):
            count = size.astype(np.int64) - window + 1
            part = np.repeat(np.arange(len(count)), count)
            low = np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
            begin = first[part] + low
            found = range_hashes(hashes, begin, begin + window).view(np.int64)
            columns = [*(k.take(pa.array(part)) for k in keys), pa.array(low.astype(np.int32)), pa.array(found)]
            yield pa.record_batch(columns, ["anchor", "content", "doc_id", "low", "hash"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def matches(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
            table = pa.Table.from_batches(rows).combine_chunks()
            words = table.column("words").combine_chunks()
            size = words.value_lengths().to_numpy().astype(np.int64)
            symbols = np.unique(words.flatten().to_numpy(), return_inverse=True)[1] + 1
            start = np.cumsum(size + 1) - size - 1
            text = np.zeros(int(size.sum()) + len(size), np.int64)
            text[np.arange(len(symbols)) + np.repeat(np.arange(len(size)), size)] = symbols
            part, low, high = earlier_matches(text, start, start + size, table.column("doc_id").to_numpy(), window)
            taken = table.select(["anchor", "content"]).take(pa.array(part)).combine_chunks()
            return pa.record_batch(
                [*(c.combine_chunks() for c in taken.columns), pa.array((low - start[part]).astype(np.int32)), pa.array((high - start[part]).astype(np.int32))],
                ["anchor", "content", "low", "high"],
            )

        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:  # sorted by anchor: a block ends between two anchors
            anchor = batch.column(0).to_numpy()
            if size > block_words:
                last = held[-1].column(0)[-1].as_py()
                cut = int(np.searchsorted(anchor, last, "right")) if anchor[0] == last else 0
                if cut < len(anchor):
                    yield matches([*held, batch.slice(0, cut)])
                    held, size, batch = [], 0, batch.slice(cut)
            held.append(batch)
            size += len(batch.column(3).flatten())
        if held:
            yield matches(held)

    words = read(several.where(F.col("words") <= block_words), read_words, "words array<int>")
    found = words.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        search, "anchor long, content long, low int, high int"
    )
    crowded = several.where(F.col("words") > block_words)
    if not crowded.isEmpty():
        found = found.union(crowded_matches(read(crowded, read_windows, "low int, hash long"), window))
    found = found.groupBy("anchor", "content").agg(F.collect_list(F.struct("low", "high")).alias("matches"))
    # a content's first document keeps it but for its matches; every later document loses all of it
    firsts = contents.select("anchor", "content", F.col("first.doc_id").alias("first_doc")).join(found, ["anchor", "content"], "left")
    whole = F.array(F.struct(F.lit(0).alias("low"), F.col("size").alias("high")))
    ranges = shared.join(firsts, ["anchor", "content"]).select(
        "doc_id", "start", F.explode(F.when(F.col("doc_id") > F.col("first_doc"), whole).otherwise(F.col("matches"))).alias("m")
    )
    ranges = ranges.select("doc_id", F.struct((F.col("start") + F.col("m.low")).alias("low"), (F.col("start") + F.col("m.high")).alias("high")).alias("r"))
    return ranges.groupBy("doc_id").agg(F.sort_array(F.collect_set("r")).alias("ranges")).withColumn("doc_id", F.col("doc_id").cast(doc_type))


def remove_repeats(documents: DataFrame, window: int = 50, block_words: int = _BLOCK_WORDS) -> DataFrame:
    """Each document's words without repeated passages: (doc_id, n_words, n_removed, text).

    The words left are joined by one space. A null text has no words; rows without
    doc_id keep all words, and rows that share a doc_id count as one document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                part = batch.slice(row, 256)
                totals, removed, texts = [], [], []
                for text, ranges in zip(part.column(1), part.column(2), strict=True):
                    words = (text.as_py() or "").encode().split()
                    kept, at = [], 0
                    for r in ranges.as_py() or ():
                        kept += words[at : max(at, r["low"])]
                        at = max(at, r["high"])
                    kept += words[at:]
                    totals.append(len(words))
                    removed.append(len(words) - len(kept))
                    texts.append(b" ".join(kept))
                yield pa.record_batch(
                    [part.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    found = documents.select("doc_id", "text").join(repeated_ranges(documents, window, block_words), "doc_id", "left")
    return found.mapInArrow(cut, f"doc_id {dict(documents.dtypes)['doc_id']}, n_words long, n_removed long, text string")


def without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts of every document, and the digest of the words left after substring dedup."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
