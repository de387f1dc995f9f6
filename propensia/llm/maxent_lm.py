"""Hashed maximum-entropy language model with a class-factored softmax.

P(word | context) = P(class | context) * P(word | class). Words fall into
suffix groups, and groups that follow similar words share a class. The first
factor is a softmax over hashed features of the three words before: n-grams
and skips. The second is the softmax of a model with one weight per word, whose
optimum is known: the word's smoothed share of its class. The model therefore
needs no table of all words in any one place; word counts stay distributed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from propensia.llm.words import Words, mix, text_slices
from propensia.session import materialize

GROUPS = 4096
CLASSES = 32
BROADCAST_WORDS = 200_000
_PAIRS = 1 << 14
_SKETCH = 16
_STEP = 16_384
_END = np.uint64(0xE2D)


@dataclass(frozen=True)
class Tokens:
    """Tokens of consecutive texts, each text followed by its end: word, suffix group, and text number."""

    word: np.ndarray
    group: np.ndarray
    text: np.ndarray

    def before(self, k: int) -> np.ndarray:
        """Suffix group of the token ``k`` places back in the same text, else the group of text ends."""
        out = np.full(len(self.group), GROUPS - 1, np.int64)
        same = self.text[k:] == self.text[:-k]
        out[k:][same] = self.group[:-k][same]
        return out


def _tokens(words: Words) -> Tokens:
    size = np.diff(words.first)
    at = np.arange(len(words.hashes)) + np.repeat(np.arange(len(size)), size)
    ends = np.cumsum(size + 1) - 1
    word = np.full(len(words.hashes) + len(size), _END, np.uint64)
    word[at] = words.hashes
    data, last = words.data, words.ends
    suffix = data[last - 1].astype(np.uint64)
    for k in (2, 3):
        inside = last - k >= words.starts
        suffix = suffix << np.uint64(8) | np.where(inside, data[np.maximum(last - k, 0)], 0).astype(np.uint64)
    group = np.full(len(word), GROUPS - 1, np.int64)
    group[at] = (mix(suffix) % np.uint64(GROUPS - 1)).astype(np.int64)
    text = np.zeros(len(word), np.int64)
    text[ends[:-1] + 1] = 1
    return Tokens(word, group, np.cumsum(text))


def _features(tokens: Tokens) -> np.ndarray:
    """Rows of the weight table for each token: bias, last word, skips over one and two words, last two words."""
    one, two, three = (tokens.before(k) for k in (1, 2, 3))
    pair = (mix((one * GROUPS + two).astype(np.uint64)) % np.uint64(_PAIRS)).astype(np.int64)
    return np.stack([np.zeros_like(one), 1 + one, 1 + GROUPS + two, 1 + 2 * GROUPS + three, 1 + 3 * GROUPS + pair])


def _log_softmax(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    logits = weights[rows[0]]
    for r in rows[1:]:
        logits = logits + weights[r]
    logits -= logits.max(1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(1, keepdims=True))


def _token_batches(batches: Iterator[pa.RecordBatch], column: int) -> Iterator[tuple[pa.RecordBatch, Tokens]]:
    for batch in batches:
        for start, end, words in text_slices(batch.column(column), lower=True):
            yield batch.slice(start, end - start), _tokens(words)


def count_words(documents: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Counts of all words (word, group, c), and a sketch of what stands around each suffix group.

    The sketch sums fixed random vectors of the two groups before each token; its
    size doesn't depend on the corpus.
    """
    directions = np.random.default_rng(3).normal(size=(GROUPS, _SKETCH))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((_SKETCH, GROUPS))
        held: list[tuple[np.ndarray, ...]] = []

        def merged() -> pa.RecordBatch:
            word, group, n = map(np.concatenate, zip(*held, strict=True))
            word, first, back = np.unique(word, return_index=True, return_inverse=True)
            total = np.bincount(back, n)
            return pa.record_batch({"word": word.view(np.int64), "group": group[first].astype(np.int32), "n": total})

        for _, tokens in _token_batches(batches, 0):
            around = directions[tokens.before(1)] + directions[tokens.before(2)]
            for k in range(_SKETCH):
                sketch[k] += np.bincount(tokens.group, around[:, k], GROUPS)
            word, first, n = np.unique(tokens.word, return_index=True, return_counts=True)
            held.append((word, tokens.group[first], n))
            if sum(len(h[0]) for h in held) > 3_000_000:
                yield merged()
                held.clear()
        if held:
            yield merged()
        cell = np.flatnonzero(sketch)
        yield pa.record_batch({"word": cell, "group": np.full(len(cell), -1, np.int32), "n": sketch.ravel()[cell]})

    partial = documents.select("text").mapInArrow(count, "word long, group int, n double")
    counts = materialize(partial.groupBy("word", "group").agg(F.sum("n").alias("c")))
    sketch = np.zeros(_SKETCH * GROUPS)
    for cell, value in counts.where("group = -1").select("word", "c").collect():
        sketch[cell] = value
    return counts.where("group >= 0").withColumn("c", F.col("c").cast("long")), sketch.reshape(_SKETCH, GROUPS)


def group_classes(sketch: np.ndarray, size: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """Class of each suffix group: weighted k-means over what stands before its words."""
    points = (sketch / np.maximum(size, 1)).T
    weight = np.sqrt(size)
    centres = points[np.argsort(-size, kind="stable")[:classes]]
    for _ in range(25):
        nearest = ((centres**2).sum(1) - 2 * points @ centres.T).argmin(1)
        total = np.bincount(nearest, weight, classes)
        sums = np.stack([np.bincount(nearest, weight * p, classes) for p in points.T], 1)
        centres = np.where(total[:, None] > 0, sums / np.maximum(total, 1e-9)[:, None], centres)
    return nearest


def train_class_model(documents: DataFrame, classes: np.ndarray, priors: np.ndarray, rounds: int = 3) -> np.ndarray:
    """Weights of P(class | context), from one pass over all documents in ``rounds`` parts.

    Each task follows the gradient over its documents from the shared weights and
    returns its change; the changes are averaged by tokens with a Spark
    aggregation after each part. The table has a fixed size.
    """
    n_rows = 1 + 3 * GROUPS + _PAIRS
    weights = np.zeros((n_rows, len(priors)), np.float32)
    weights[0] = np.log(priors)
    context = documents.sparkSession.sparkContext
    for part in range(rounds):
        shared = context.broadcast(weights)

        def descend(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            start = shared.value
            own, steps, seen = start.copy(), np.zeros(n_rows, np.float32), 0
            for _, tokens in _token_batches(batches, 0):
                target, features = classes[tokens.group], _features(tokens)
                for at in range(0, len(target), _STEP):
                    rows, wanted = features[:, at : at + _STEP], target[at : at + _STEP]
                    slope = np.exp(_log_softmax(own, rows))
                    slope[np.arange(len(wanted)), wanted] -= 1
                    for r in rows:
                        order = np.argsort(r, kind="stable")
                        first = np.flatnonzero(np.r_[True, np.diff(r[order]) != 0])
                        row, n = r[order[first]], np.diff(np.r_[first, len(r)])
                        rate = 1.0 / ((n + 4) * np.sqrt(1 + 0.2 * steps[row]))
                        own[row] -= np.add.reduceat(slope[order], first) * rate[:, None].astype(np.float32)
                        steps[row] += 1
                seen += len(target)
            if seen:
                change = (own - start) * np.float32(seen)
                moved = np.flatnonzero(np.abs(change).max(1) > 0)
                values = pa.ListArray.from_arrays(
                    np.arange(0, len(moved) * change.shape[1] + 1, change.shape[1], dtype=np.int32), change[moved].ravel()
                )
                yield pa.record_batch({"row": pa.array(np.r_[moved, -1]), "change": pa.concat_arrays([values, pa.array([[float(seen)] * change.shape[1]], values.type)])})

        own = documents.where(F.pmod(F.xxhash64("doc_id"), F.lit(rounds)) == part).select("text")
        changes = own.mapInArrow(descend, "row long, change array<float>")
        sums = changes.groupBy("row").agg(F.array(*(F.sum(F.col("change")[k]) for k in range(len(priors)))).alias("change"))
        found = dict(sums.toArrow().to_pydict().items())
        table = dict(zip(found["row"], found["change"], strict=True))
        if seen := table.pop(-1, None):
            rows = np.fromiter(table, np.int64, len(table))
            if len(rows):
                weights = weights.copy()
                weights[rows] += (np.array(list(table.values())) / seen[0]).astype(np.float32)
        shared.unpersist()
    return weights


def score_documents(documents: DataFrame, training: DataFrame) -> DataFrame:
    """Unigram and model log10 probabilities of whole texts, learned from ``training``.

    Returns doc_id, n_tokens, n_known, train_tokens, base_score and score. Texts
    are lower-cased (A-Z); a text's tokens are its words and one end. Null texts
    are empty. Rows that repeat a doc_id are scored as one text each and summed.
    """
    counts, sketch = count_words(training)
    by_group = counts.groupBy("group").agg(F.sum("c"), F.count("*")).collect()
    size, distinct = np.zeros(GROUPS), np.zeros(GROUPS)
    for group, n, words in by_group:
        size[group], distinct[group] = n, words
    n, v = int(size.sum()), int(distinct.sum())
    classes = group_classes(sketch, size)
    # one more word per class stands for all unseen ones, so that the model sums to 1
    room = np.bincount(classes, size + distinct, CLASSES) + 1
    weights = train_class_model(training, classes, room / room.sum())

    top = counts.orderBy(F.desc("c"), "word").limit(BROADCAST_WORDS).select("word", "c").toArrow()
    word, c = (top.column(k).to_numpy() for k in (0, 1))
    order = np.argsort(word)
    shared = documents.sparkSession.sparkContext.broadcast((weights, classes, np.log10(room), word[order], c[order]))
    score = _scorer(shared)
    doc_type = dict(documents.dtypes)["doc_id"]
    parts = materialize(
        documents.select("doc_id", "text").mapInArrow(score, f"doc_id {doc_type}, word long, n long, known long, seen double, model double")
    )
    rare = parts.where("word IS NOT NULL").select("doc_id", "word", "n").join(counts.select("word", "c"), "word")
    rare = rare.select("doc_id", F.lit(0).alias("n"), F.col("n").alias("known"), (F.col("n") * F.log10(F.col("c") + 1)).alias("seen"), F.lit(0.0).alias("model"))
    found = parts.where("word IS NULL").drop("word").union(rare).groupBy("doc_id").agg(*(F.sum(x).alias(x) for x in ("n", "known", "seen", "model")))
    return found.select(
        "doc_id",
        F.col("n").alias("n_tokens"),
        F.col("known").alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (F.col("seen") - F.col("n") * float(np.log10(n + v + 1))).alias("base_score"),
        (F.col("seen") + F.col("model")).alias("score"),
    )


def _scorer(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores per text, with frequent words looked up at once; other words leave as rows of their own."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, classes, room, common, c = shared.value
        for batch, tokens in _token_batches(batches, 1):
            texts, target = batch.num_rows, classes[tokens.group]
            model = -room[target]
            features = _features(tokens)
            for at in range(0, len(target), _STEP):
                part = slice(at, at + _STEP)
                chosen = _log_softmax(weights, features[:, part])[np.arange(len(target[part])), target[part]]
                model[part] += chosen / np.log(10)
            word = tokens.word.view(np.int64)
            at = np.minimum(np.searchsorted(common, word), max(len(common) - 1, 0))
            known = common[at] == word if len(common) else np.zeros(len(word), bool)
            seen = np.where(known, np.log10(c[at] + 1.0), 0) if len(common) else np.zeros(len(word))
            sums = [np.bincount(tokens.text, x, texts) for x in (np.ones(len(word)), known, seen, model)]
            yield pa.record_batch(
                [batch.column(0), pa.nulls(texts, pa.int64()), pa.array(sums[0].astype(np.int64)), pa.array(sums[1].astype(np.int64)), pa.array(sums[2]), pa.array(sums[3])],
                ["doc_id", "word", "n", "known", "seen", "model"],
            )
            text, word = tokens.text[~known], word[~known]
            order = np.lexsort((word, text))
            text, word = text[order], word[order]
            first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(word) != 0)]) if len(word) else np.zeros(0, np.int64)
            times, none = np.diff(np.r_[first, len(word)]), np.zeros(len(first))
            yield pa.record_batch(
                [batch.column(0).take(pa.array(text[first])), pa.array(word[first]), pa.array(times), pa.array(none.astype(np.int64)), pa.array(none), pa.array(none)],
                ["doc_id", "word", "n", "known", "seen", "model"],
            )

    return score


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; those whose crc32(doc_id) leaves 2 when divided by 7 are held out of training."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(7)) == 2, F.lit(False))
    scores = score_documents(documents, documents.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
