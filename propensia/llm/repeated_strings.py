"""Suffix-array dedup: remove strings of 50 bytes that stand in an earlier document.

A string is routed by the smallest hash of the 16-byte runs inside it (its anchor),
so equal strings meet in one task. Neighbouring strings with one anchor form a part.
Parts that several documents have as a whole are compared once, as the earliest
document's, and only with different ones of their anchor. A task sorts the suffixes
of its parts, scans their common prefixes with a stack and so finds every
maximal repeat with all its places; where a repeat has a place in an earlier
document, it is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.llm.words import BYTE_VALUES, mix, range_hashes, sliding_min

_RUN = 16
_OPEN_CONTENTS = 64
_BLOCK_BYTES = 1 << 19
_SLICE_BYTES = 1 << 20
_PARTS = "anchor long, doc_id long, key long, start int, size int, piece binary"
_PART_NAMES = ["anchor", "doc_id", "key", "start", "size", "piece"]


def byte_slices(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of about a megabyte of a text column at a time."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + _SLICE_BYTES, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def anchored_parts(data: np.ndarray, offsets: np.ndarray, window: int, run: int) -> tuple[np.ndarray, ...]:
    """(row, start, end, anchor) of the runs of windows with one anchor, or of every window if ``run`` is as long."""
    if len(data) < window:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(len(data) - run + 1)
    least = sliding_min(range_hashes(BYTE_VALUES[data], at, at + run), window - run + 1)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(row[: len(data) - window + 1] == row[window - 1 :])
    anchor = least[start]
    new = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (np.diff(start) != 1) | (run == window)][: len(start)])
    last = start[np.r_[new[1:], len(start)][: len(new)] - 1]
    # 48 bits are enough to route by, and take less room in the shuffles
    return row[start[new]], start[new], last + window, mix(anchor[new]) >> np.uint64(16)


def compared_parts(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, repeats, others): content hashes of each document's parts that an earlier document has as a whole,
    and of those whose anchor has other contents too, so that they may share a string with one of these."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in byte_slices(batch.column(1)):
                row, start, stop, anchor = anchored_parts(data, offsets, window, min(_RUN, window))
                content = range_hashes(BYTE_VALUES[data], start, stop)
                doc = batch.column(0).slice(at, end - at).to_numpy()[row]
                order = np.lexsort((doc, content, anchor))
                doc, content, anchor = doc[order], content[order], anchor[order]
                first = np.r_[True, (anchor[1:] != anchor[:-1]) | (content[1:] != content[:-1])][: len(doc)]
                new = first | np.r_[False, doc[1:] != doc[:-1]][: len(doc)]
                # an anchor with many contents in this slice is settled for these, and only a few
                # of them go on to meet those of other slices, however many documents there are
                group = np.cumsum(np.r_[True, anchor[1:] != anchor[:-1]][: len(doc)]) - 1
                nth = np.cumsum(first)
                nth -= nth[np.flatnonzero(np.r_[True, group[1:] != group[:-1]][: len(doc)])][group] if len(doc) else 0
                crowded = (np.bincount(group, first) > _OPEN_CONTENTS)[group] if len(doc) else first
                repeats, others = np.flatnonzero(new & ~first), np.flatnonzero(first & crowded)
                met = np.flatnonzero(first & (nth < _OPEN_CONTENTS))
                taken = np.r_[repeats, others, met]
                state = pa.array(np.r_[np.ones(len(repeats), bool), np.zeros(len(others) + len(met), bool)], mask=np.arange(len(taken)) >= len(taken) - len(met))
                spread = np.where(np.arange(len(taken)) < len(taken) - len(met), mix(content[taken] ^ doc[taken].view(np.uint64)) >> np.uint64(16), anchor[taken])
                yield pa.record_batch([*map(pa.array, (spread.view(np.int64), content[taken].view(np.int64), doc[taken])), state], ["anchor", "content", "doc_id", "repeat"])

    found = documents.select("doc_id", "text").mapInArrow(find, "anchor long, content long, doc_id long, repeat boolean").repartition("anchor")
    equal, near = Window.partitionBy("anchor", "content"), Window.partitionBy("anchor")
    found = found.withColumn("earliest", F.min("doc_id").over(equal))
    found = found.withColumns({"low": F.min("content").over(near), "high": F.max("content").over(near)})
    found = found.withColumn("repeat", F.expr("coalesce(repeat, CASE WHEN doc_id > earliest THEN true WHEN low < high THEN false END)"))
    return found.where("repeat IS NOT NULL").groupBy("doc_id").agg(
        *(F.collect_set(F.when(F.col("repeat") == kind, F.col("content"))).alias(name) for name, kind in (("repeats", True), ("others", False)))
    )


def listed(content: np.ndarray, row: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """Whether each part's content is in the list of its row."""
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()).astype(np.uint64)
    return np.isin(content ^ mix(row.astype(np.uint64)), lists.flatten().to_numpy().view(np.uint64) ^ mix(owner))


def open_and_repeated_parts(documents: DataFrame, window: int) -> DataFrame:
    """Compared parts of ``documents`` (doc_id, key, text, repeats, others), as a table of ``_PARTS``.

    Parts that an earlier document has as a whole come without their bytes, and
    neighbouring ones as one row.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, end, data, offsets in byte_slices(batch.column(2)):
                row, start, stop, anchor = anchored_parts(data, offsets, window, min(_RUN, window))
                content = range_hashes(BYTE_VALUES[data], start, stop)
                doc, key = (batch.column(k).slice(at, end - at).to_numpy() for k in (0, 1))
                repeat, other = (listed(content, row, batch.column(k).slice(at, end - at)) for k in (3, 4))
                other &= ~repeat
                yield part_rows(data, offsets, row[other], start[other], stop[other], anchor[other], doc, key)
                row, start, stop, anchor = row[repeat], start[repeat], stop[repeat], anchor[repeat]
                new = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] > stop[:-1])][: len(row)])
                last = np.r_[new[1:], len(row)][: len(new)] - 1
                yield repeat_rows(mix(anchor[new] ^ row[new].astype(np.uint64)), doc[row[new]], key[row[new]], start[new] - offsets[row[new]], stop[last] - start[new])

    return documents.mapInArrow(cut, _PARTS)


def part_rows(data, offsets, row, start, stop, anchor, doc, key) -> pa.RecordBatch:
    """Parts of some texts with their bytes, as a batch of ``_PARTS``."""
    size = stop - start
    ends = np.r_[0, np.cumsum(size)]
    taken = np.arange(ends[-1]) - np.repeat(ends[:-1] - start, size)
    pieces = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[taken])])
    numbers = [(start - offsets[row]).astype(np.int32), size.astype(np.int32)]
    return pa.record_batch([*map(pa.array, (anchor.view(np.int64), doc[row], key[row], *numbers)), pieces], _PART_NAMES)


def repeat_rows(anchor, doc, key, start, size) -> pa.RecordBatch:
    """Stretches to remove, as a batch of ``_PARTS`` without bytes."""
    columns = (anchor.view(np.int64), doc, key, start.astype(np.int32), size.astype(np.int32))
    return pa.record_batch([*map(pa.array, columns), pa.nulls(len(doc), pa.binary())], _PART_NAMES)


def order_of(key: np.ndarray, bits: int) -> np.ndarray:
    """Positions of ``key``, whose values have ``bits`` bits, in rising order."""
    low = len(key).bit_length()
    if bits + low > 63:
        return np.argsort(key)
    # sorting keys and positions as one number is several times faster
    return np.sort(key << low | np.arange(len(key))) & ((1 << low) - 1)


def suffix_order(text: np.ndarray, depth: int) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
    """Suffixes sorted by their first ``depth`` symbols, and the ranks by shorter prefixes: (length, rank).

    Symbols are below 512, so four of them are compared at once to start with.
    """
    n, span = len(text), 4
    padded = np.r_[text, np.zeros(span, text.dtype)].astype(np.int64)
    key, bits = np.zeros(n, np.int64), 9 * span
    for k in range(span):
        key = key << 9 | padded[k : k + n]
    levels = []
    while True:
        order = order_of(key, bits)
        sorted_key = key[order]
        rank = np.full(n + span, -1, np.int64)
        rank[order] = np.cumsum(np.r_[False, sorted_key[1:] != sorted_key[:-1]])
        levels.append((span, rank[: n + 1]))
        if span > depth or rank[order[-1]] == n - 1:
            return order, levels
        key, bits = rank[:n] << n.bit_length() | rank[span : n + span] + 1, 2 * n.bit_length()
        span *= 2


def common_prefixes(text: np.ndarray, left: np.ndarray, order: np.ndarray, levels: list[tuple[int, np.ndarray]], least: int) -> np.ndarray:
    """Length of the common prefix of each suffix and the next one in order, within their parts; 0 if below ``least``.

    ``left`` is the number of symbols from each position to the end of its part.
    """
    n = len(text)
    at = np.arange(n - 1)
    for _, rank in [level for level in levels if level[0] <= least][-1:]:
        ranks = rank[order]
        at = np.flatnonzero(ranks[1:] == ranks[:-1])
    a, b = order[at], order[at + 1]
    limit, length = np.minimum(left[a], left[b]), np.zeros(len(at), np.int64)
    for span, rank in reversed(levels):
        equal = span * (rank[a] == rank[b])
        length += equal
        a, b = np.minimum(a + equal, n), np.minimum(b + equal, n)
    ended, live = np.r_[text, 0], np.ones(len(at), bool)
    for _ in range(levels[0][0] - 1):
        live &= (ended[a] == ended[b]) & (a < n) & (b < n)
        length += live
        a, b = a + live, b + live
    length = np.minimum(length, limit)
    out = np.zeros(n, np.int64)
    out[at] = np.where(length >= least, length, 0)
    return out


def prefix_intervals(prefixes: np.ndarray) -> np.ndarray:
    """(length, first, last) of every interval of suffixes with a common prefix, as columns.

    These are the inner nodes of the suffix tree; those below a node come before it.
    """
    found, stack, before = [], [], -1
    at = np.flatnonzero(prefixes)
    for here, length in zip(at.tolist(), prefixes[at].tolist(), strict=True):
        if here != before + 1:
            found += [(*node, before + 1) for node in reversed(stack)]
            stack = []
        first = here
        while stack and stack[-1][0] > length:
            found.append((*stack[-1], here))
            first = stack.pop()[1]
        if not stack or stack[-1][0] < length:
            stack.append((length, first))
        before = here
    found += [(*node, before + 1) for node in reversed(stack)]
    return np.array(found, np.int64).reshape(-1, 3).T


def maximal_repeats(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Repeats of at least ``least`` symbols that no longer repeat has at all the same places.

    ``text`` holds parts ``starts`` to ``ends`` with 0 after each. Returns the order of
    suffixes and the columns (length, first, last): a repeat stands at the positions
    ``order[first]`` to ``order[last]``.
    """
    order, levels = suffix_order(text, int((ends - starts).max()))
    left = np.repeat(ends, ends - starts + 1) - np.arange(len(text))
    nodes = prefix_intervals(common_prefixes(text, left, order, levels, least))
    # a repeat that the same symbol precedes everywhere is the tail of a longer one
    before = text[order - 1]
    changes = np.cumsum(np.r_[True, (before[1:] != before[:-1]) | (before[1:] == 0)])
    return order, nodes[:, changes[nodes[2]] > changes[nodes[1]]]


def repeated_places(pieces: pa.BinaryArray, doc: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, start, end) of the strings in ``pieces`` that also stand in a piece of an earlier document."""
    size = np.diff(np.frombuffer(pieces.buffers()[1], np.int32)[pieces.offset : pieces.offset + len(pieces) + 1]).astype(np.int64)
    starts = np.cumsum(size + 1) - size - 1
    text = np.zeros(int(size.sum()) + len(size), np.int16)
    data = np.frombuffer(b"".join(pieces.to_pylist()), np.uint8)
    text[np.arange(len(data)) + np.repeat(np.arange(len(size)), size)] = data.astype(np.int16) + 1
    order, (length, first, last) = maximal_repeats(text, starts, starts + size, least)
    owner = np.repeat(np.arange(len(size)), size + 1)[order]
    docs = np.r_[doc[owner], 0]
    bounds = np.c_[first, last + 1].ravel()
    earliest, latest = (least_or_most.reduceat(docs, bounds)[::2] if len(first) else first for least_or_most in (np.minimum, np.maximum))
    several = earliest < latest
    # longer repeats come first, so each suffix keeps its longest match; the matches of
    # periodic text would take up far more room if listed for every repeat
    matched = np.zeros(len(text), np.int64)
    for n, a, b, source in zip(*(x[several].tolist() for x in (length, first, last + 1, earliest)), strict=True):
        part = matched[a:b]
        part[(part == 0) & (docs[a:b] > source)] = n
    at, span = order[matched > 0], matched[matched > 0]
    depth = np.bincount(at, minlength=len(text) + 1) - np.bincount(at + span, minlength=len(text) + 1)
    edge = np.flatnonzero(np.diff(np.r_[False, np.cumsum(depth) > 0, False]))
    begin, end = edge[::2], edge[1::2]
    piece = np.searchsorted(starts, begin, "right") - 1
    return piece, begin - starts[piece], end - starts[piece]


def blocks(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[tuple[pa.Table, bool]]:
    """Rows sorted by anchor in tables of about ``limit`` bytes that don't split an anchor.

    The rows of an anchor with more bytes come in several tables, marked True.
    """
    held, crowded = None, None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if crowded is not None:
            cut = int(np.searchsorted(rows["anchor"].to_numpy(), crowded, "right"))
            yield rows.slice(0, cut), True
            rows, crowded = rows.slice(cut), crowded if cut == len(rows) else None
        held = pa.concat_tables([held, rows]) if held else rows
        if held.nbytes > limit:
            anchor = held["anchor"].to_numpy()
            cut = int(np.searchsorted(anchor, anchor[-1]))
            yield held.slice(0, cut), False
            held = held.slice(cut)
            if held.nbytes > limit:
                yield held, True
                held, crowded = None, anchor[-1]
    if held:
        yield held, False


def together(parts: DataFrame) -> DataFrame:
    """Parts by anchor, with the ``earliest`` document that has an equal part."""
    equal = Window.partitionBy("anchor", "piece")
    return parts.repartition("anchor").withColumn("earliest", F.min("doc_id").over(equal)).sortWithinPartitions("anchor")


def open_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The parts that no earlier document has as a whole."""
    for batch in batches:
        yield batch.filter(pc.and_(batch["piece"].is_valid(), pc.equal(batch["doc_id"], batch["earliest"])))


def search(parts: DataFrame, window: int, limit: int) -> DataFrame:
    """Stretches of ``parts`` that an earlier document has too, but for anchors with over ``limit`` bytes of different parts."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def still_open() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = pc.or_(batch["piece"].is_null(), pc.greater(batch["doc_id"], batch["earliest"]))
                done.append(repeat_rows(*(c.to_numpy() for c in batch.filter(whole).columns[:5])))
                yield from open_parts([batch])

        done: list[pa.RecordBatch] = []
        for rows, crowded in blocks(still_open(), limit):
            yield from done
            done.clear()
            anchor = rows["anchor"].to_numpy()
            alone = np.r_[True, anchor[1:] != anchor[:-1], True]
            rows = rows.filter(pa.array(~(alone[:-1] & alone[1:])[: len(rows)])).combine_chunks()
            if len(rows) and not crowded:
                doc, key, start = (rows[c].to_numpy() for c in ("doc_id", "key", "start"))
                piece, low, high = repeated_places(rows["piece"].combine_chunks(), doc, window)
                yield repeat_rows(rows["anchor"].to_numpy()[piece], doc[piece], key[piece], start[piece] + low, high - low)
        yield from done

    return together(parts).mapInArrow(find, _PARTS)


def crowded_windows(parts: DataFrame, window: int, limit: int) -> DataFrame:
    """Every window of the parts that ``search`` leaves out, as a part of its own with its own hash as anchor."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, crowded in blocks(open_parts(batches), limit):
            for batch in rows.to_batches() if crowded else ():
                for at, end, data, offsets in byte_slices(batch["piece"]):
                    row, start, stop, anchor = anchored_parts(data, offsets, window, window)
                    doc, key, begin = (batch[c].slice(at, end - at).to_numpy() for c in ("doc_id", "key", "start"))
                    found = part_rows(data, offsets, row, start, stop, anchor, doc, key)
                    yield found.set_column(3, "start", pa.array(found["start"].to_numpy() + begin[row]))

    return together(parts).mapInArrow(cut, _PARTS)


def remove_repeated_strings(documents: DataFrame, window: int = 50, block_bytes: int = _BLOCK_BYTES) -> DataFrame:
    """Each document's bytes without repeated strings: (doc_id, n_bytes, spans, left).

    ``spans`` are the removed stretches (start, end) of the UTF-8 text, apart from each
    other, and ``left`` the other bytes, which need not be valid text. A null text is
    empty. Rows without doc_id keep all bytes; rows that share one count as one
    document, which never repeats itself.
    """
    doc_type = dict(documents.dtypes)["doc_id"]
    doc_id = "doc_id" if doc_type == "bigint" else F.col("doc_id").cast("long").alias("doc_id")
    documents = documents.select(doc_id, F.xxhash64("text").alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    # one plan without a table in between: both joins read the same shuffled texts
    known, nameless = documents.where("doc_id IS NOT NULL"), documents.where("doc_id IS NULL")
    compared = compared_parts(known, window)
    known = known.repartition("doc_id")
    parts = open_and_repeated_parts(known.join(compared, "doc_id").select("doc_id", "key", "text", "repeats", "others"), window)
    # single windows are equal if their anchors are, so none of these is crowded again
    found = search(parts, window, block_bytes).union(search(crowded_windows(parts, window, block_bytes), window, block_bytes))
    ranges = found.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "size")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sizes, spans, left = [], [], []
                for key, text, ranges in zip(*rows.columns[1:], strict=True):
                    data = np.frombuffer(text.as_buffer() or b"", np.uint8)
                    depth = np.zeros(len(data) + 1, np.int64)
                    if ranges.is_valid:
                        keys, start, size = (c.to_numpy() for c in ranges.values.flatten())
                        start, size = start[keys == key.as_py()], size[keys == key.as_py()]
                        depth = np.bincount(start, minlength=len(depth)) - np.bincount(start + size, minlength=len(depth))
                    gone = np.cumsum(depth)[:-1] > 0
                    edge = np.flatnonzero(np.diff(np.r_[False, gone, False].astype(np.int8)))
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in edge.reshape(-1, 2).tolist()])
                    left.append(data[~gone].tobytes())
                span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.record_batch([rows.column(0), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(left, pa.binary())], ["doc_id", "n_bytes", "spans", "left"])

    rows = known.join(ranges, "doc_id", "left").select("doc_id", "key", "text", "ranges")
    rows = rows.union(nameless.withColumn("ranges", F.lit(None)))
    schema = "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, left binary"
    return rows.mapInArrow(cut, schema).withColumn("doc_id", F.col("doc_id").cast(doc_type))


def without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts of every document, and the digest of the bytes left after removing repeated strings."""
    left = remove_repeated_strings(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    removed = F.expr("n_bytes - octet_length(left)")
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("left", 256).alias("kept_sha256"))
