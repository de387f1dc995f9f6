"""Approximate nearest neighbours: NN-descent builds a neighbour graph, greedy search walks it.

Vectors are spread over shards of bounded size. In each shard, Spark joins the
neighbours of neighbours until few lists change; the joins carry numbers of nodes
only, and each shard's task compares them against one copy of its vectors. A search
starts at nodes from which all others are near in the graph, and keeps expanding
the best ones it has seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from propensia.session import materialize

SHARD_VECTORS = 20_000
QUERY_BLOCK = 4_096
_LISTS = ["shard", "at", "others", "near", "fresh"]
_BEAM = 160
_EXPAND = 4


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _ranked(partition: list[str], order: list[Column], k: int, frame: DataFrame) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*partition).orderBy(*order))
    return frame.withColumn("rank", rank).where(F.col("rank") <= k)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(id, vector) in doubles, each row once, without null or zero vectors and null or non-finite components."""
    usable = """id IS NOT NULL AND vector IS NOT NULL AND exists(vector, x -> x != 0)
      AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"""
    # adding 0.0 turns -0.0 into 0.0
    return vectors.where(usable).select("id", F.transform("vector", lambda x: x.cast("double") + 0.0).alias("vector")).distinct()


def distinct_vectors(vectors: DataFrame, copies: int) -> DataFrame:
    """(node, ids, vector): each distinct vector once, with its ``copies`` smallest ids."""
    first = _ranked(["vector"], [F.col("id")], copies, vectors)
    grouped = first.groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    return grouped.select(F.col("ids")[0].alias("node"), "ids", "vector")


def _unit_points(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that gives all the same length, so that nearness is the order of inner products."""
    scaled = vectors / longest
    return np.c_[scaled, np.sqrt(np.maximum(0.0, 1 - (scaled * scaled).sum(1)))]


def _nearest_lists(shard: int, n: int, k: int, at: np.ndarray, other: np.ndarray, near: np.ndarray, fresh: np.ndarray) -> pa.Table:
    """The ``k`` nearest others of each of ``n`` nodes; a link given twice is fresh only if both are."""
    order = np.lexsort((fresh, other, at))
    once = order[np.r_[True, (at[order][1:] != at[order][:-1]) | (other[order][1:] != other[order][:-1])][: len(order)]]
    order = once[np.lexsort((other[once], -near[once], at[once]))]
    ends = np.searchsorted(at[order], np.arange(n + 1))
    order = order[np.arange(len(order)) - ends[at[order]] < k]
    ends = np.searchsorted(at[order], np.arange(n + 1)).astype(np.int32)
    values = (other[order].astype(np.int32), near[order], fresh[order])
    lists = [pa.ListArray.from_arrays(ends, pa.array(v)) for v in values]
    return pa.table([pa.array(np.full(n, shard)), pa.array(np.arange(n, dtype=np.int32)), *lists], names=_LISTS)


def _list_rows(lists: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    """(at, value) for every entry of a list column."""
    values = lists[column].combine_chunks()
    return np.repeat(lists["at"].to_numpy(), values.value_lengths().to_numpy()), values.flatten().to_numpy(zero_copy_only=False)


def neighbour_graph(points: DataFrame, longest: float, k: int = 24, max_rounds: int = 8, until: float = 0.02, seed: int = 5) -> DataFrame:
    """(shard, at, others, near, fresh): about the ``k`` nearest nodes of each node within its shard, by NN-descent.

    ``points`` has (shard, at, vector); ``at`` numbers a shard's nodes from 0 on, and
    ``longest`` is the greatest length of a vector. The first lists come from blocks of
    nodes that lie together along random directions. In each round every node passes
    its neighbours, and the nodes that name it, on to each other. Rounds end when fewer
    than ``until`` of the entries are new.
    """
    schema = "shard long, at int, others array<int>, near array<double>, fresh array<boolean>"

    def start(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        point, found = _unit_points(_matrix(rows["vector"]), longest), []
        for direction in np.random.default_rng(seed).normal(size=(4, point.shape[1])):
            order = np.argsort(point @ direction)
            for first in range(0, len(order), 256):
                block = order[first : first + 256]
                near = point[block] @ point[block].T
                np.fill_diagonal(near, -np.inf)
                best = np.argsort(-near, axis=1)[:, : min(k // 2, len(block) - 1)]
                found.append((np.repeat(block, best.shape[1]), block[best].ravel(), np.take_along_axis(near, best, 1).ravel()))
        at, other, near = map(np.concatenate, zip(*found, strict=True))
        return _nearest_lists(rows["shard"][0].as_py(), len(point), k, at, other, near, np.ones(len(at), bool))

    def improve(rows: pa.Table, heard: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        point, n = _unit_points(_matrix(rows["vector"]), longest), rows.num_rows
        (old_at, old), old_near = _list_rows(rows, "others"), _list_rows(rows, "near")[1]
        size = rows["others"].combine_chunks().value_lengths().to_numpy()
        worst = np.full(n, -np.inf)
        worst[size == k] = old_near[np.cumsum(size)[size == k] - 1]
        found = [(old_at, old, old_near)]
        for part in heard.to_batches(max_chunksize=20_000) if heard.num_rows else ():
            at, other = _list_rows(pa.Table.from_batches([part]), "candidates")
            pair = np.unique(at.astype(np.int64) * n + other)
            for first in range(0, len(pair), 100_000):
                at, other = np.divmod(pair[first : first + 100_000], n)
                near = np.einsum("ij,ij->i", point[at], point[other])
                better = (near > worst[at]) & (at != other)
                found.append((at[better], other[better], near[better]))
        at, other, near = map(np.concatenate, zip(*found, strict=True))
        return _nearest_lists(rows["shard"][0].as_py(), n, k, at, other, near, np.arange(len(at)) >= len(old))

    lists = materialize(points.groupBy("shard").applyInArrow(start, schema))
    for _ in range(max_rounds):
        links = lists.select("shard", "at", F.explode(F.arrays_zip("others", "fresh")).alias("link")).select("shard", "at", "link.others", "link.fresh")
        both = links.union(links.select("shard", "others", "at", "fresh")).toDF("shard", "centre", "member", "fresh")
        member = F.struct((~F.col("fresh")).alias("old"), F.xxhash64("centre", "member").alias("by"), "member")
        meeting = both.groupBy("shard", "centre").agg(F.slice(F.sort_array(F.collect_set(member)), 1, k + k // 4).alias("members"))
        # two old neighbours of a node have met before
        new = F.filter("members", lambda m: ~m.old).member
        heard = meeting.select("shard", F.explode("members").alias("one"), F.col("members.member").alias("all"), new.alias("new"))
        heard = heard.select("shard", F.col("one.member").alias("at"), F.when(F.col("one.old"), F.col("new")).otherwise(F.col("all")).alias("candidates"))
        known = points.join(lists, ["shard", "at"]).select("shard", "at", "vector", "others", "near")
        lists = materialize(known.groupBy("shard").cogroup(heard.where("size(candidates) > 0").groupBy("shard")).applyInArrow(improve, schema))
        fresh, entries = lists.agg(F.sum(F.size(F.filter("fresh", lambda f: f))), F.sum(F.size("others"))).first()
        if (fresh or 0) <= until * (entries or 0):
            break
    return lists


def entry_nodes(graph: np.ndarray, steps: int = 2) -> np.ndarray:
    """Nodes from which every node is at most ``steps`` links away, so that no separate group is missed.

    Row i of ``graph`` lists the neighbours of node i, filled up with the number of nodes.
    """
    n = len(graph)
    near = np.zeros(n + 1, bool)
    near[n] = True  # stands for no node
    entries = []
    for node in np.random.default_rng(0).permutation(n).tolist():
        if near[node]:
            continue
        entries.append(node)
        reached = np.array([node])
        near[node] = True
        for _ in range(steps):
            reached = graph[reached[reached < n]].ravel()
            near[reached] = True
    return np.sort(np.array(entries, np.int64))


def _search(graph: np.ndarray, point: np.ndarray, query: np.ndarray, wanted: int) -> np.ndarray:
    """Best-first search from the same entry nodes for all queries; the best ``wanted`` nodes, -1 if fewer."""
    n, beam = len(point), max(_BEAM, wanted)
    entries = np.union1d(np.linspace(0, n - 1, min(n, 64)).astype(np.int64), entry_nodes(graph))
    out = np.full((len(query), wanted), -1)
    for at in range(0, len(query), 128):
        q = query[at : at + 128]
        rows = np.arange(len(q))[:, None]
        seen = np.zeros((len(q), n + 1), bool)
        seen[:, n] = True  # stands for no node
        best = np.tile(entries, (len(q), 1))
        seen[rows, best] = True
        score = q @ point[entries].T
        spent = np.zeros(best.shape, bool)
        while True:
            open_ = np.where(spent, -np.inf, score)
            pick = np.argsort(-open_, axis=1)[:, :_EXPAND]
            live = np.take_along_axis(open_, pick, 1) > -np.inf
            if not live.any():
                break
            np.put_along_axis(spent, pick, True, 1)
            new = np.where(live[:, :, None], graph[np.take_along_axis(best, pick, 1)], n).reshape(len(q), -1)
            new.sort(1)
            new[:, 1:][new[:, 1:] == new[:, :-1]] = n
            new[seen[rows, new]] = n
            seen[rows, new] = True
            near = np.full(new.shape, -np.inf)
            who, where = np.nonzero(new < n)
            near[who, where] = np.einsum("ij,ij->i", q[who], point[new[who, where]])
            best, score = np.c_[best, new], np.c_[score, near]
            spent = np.c_[spent, new == n]
            top = np.argsort(-score, axis=1, kind="stable")[:, :beam]
            best, score, spent = (np.take_along_axis(x, top, 1) for x in (best, score, spent))
        best = np.where(score > -np.inf, best, -1)[:, :wanted]
        out[at : at + len(q), : best.shape[1]] = best
    return out


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, graph_k: int = 24) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, found through the graph.

    ``vectors`` and ``queries`` have (id, vector). Returns query_id, rank, id and
    score, ties by smaller id; a query is never its own answer. Unusable vectors (see
    ``usable_vectors``) and those of another length than most take no part on either side.
    """
    vectors, queries = usable_vectors(vectors), usable_vectors(queries)
    lengths = vectors.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    usual = F.size("vector") == (lengths[0] if lengths else 0)
    nodes = materialize(distinct_vectors(vectors.where(usual), k + 1))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    count, longest = nodes.agg(F.count("*"), F.max(norm)).first()
    shards = -(-count // SHARD_VECTORS) or 1
    shard = F.pmod(F.xxhash64("node"), F.lit(shards))
    numbered = F.row_number().over(Window.partitionBy("shard").orderBy("node")) - 1
    points = materialize(nodes.select("ids", "vector", "node", shard.alias("shard")).withColumn("at", numbered).drop("node"))
    lists = neighbour_graph(points.select("shard", "at", "vector"), longest or 1.0, graph_k).select("shard", "at", "others", "near")

    asked = queries.where(usual)
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    block = F.sequence(F.lit(0), F.lit(blocks - 1))
    index = points.join(lists, ["shard", "at"]).withColumn("block", F.explode(block))
    asked = asked.select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("shard"),
        F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "vector",
    )

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        schema = pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
        if not index.num_rows or not asked.num_rows:
            return schema.empty_table()
        index = index.sort_by("at").combine_chunks()
        point, n = _matrix(index.column("vector")), index.num_rows
        (at, other), near = _list_rows(index, "others"), _list_rows(index, "near")[1]
        # nodes that name a node count as its neighbours too, up to a list's length
        order = np.lexsort((at, -near, other))
        first = np.searchsorted(other[order], np.arange(n))
        order = order[np.arange(len(order)) - first[other[order]] < graph_k]
        pair = np.unique(np.r_[at, other[order]].astype(np.int64) * n + np.r_[other, at[order]])
        row, linked = np.divmod(pair, n)
        place = np.arange(len(row)) - np.searchsorted(row, row)
        graph = np.full((n, int(place.max(initial=0)) + 1), n)
        graph[row, place] = linked
        query, query_id = _matrix(asked.column("vector")), asked.column("id").to_numpy()
        found = _search(graph, point, query, k + 1)
        who, where = np.nonzero(found >= 0)
        hit = found[who, where]
        score = np.einsum("ij,ij->i", query[who], point[hit])
        ids = index.column("ids").combine_chunks()
        copies = ids.value_lengths().to_numpy()[hit]
        first = np.r_[0, np.cumsum(ids.value_lengths().to_numpy())][hit]
        at = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies) + np.repeat(first, copies)
        return pa.table([np.repeat(query_id[who], copies), ids.flatten().to_numpy()[at], np.repeat(score, copies)], schema=schema)

    found = index.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "query_id long, id long, score double")
    best = _ranked(["query_id"], [F.desc("score"), F.col("id")], k, found.where("query_id != id"))
    return best.select("query_id", "rank", "id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th embedding by inner product."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest_vectors(vectors, vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
