"""Approximate nearest neighbours over robust-pruned directed graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bakeline.llm.shared import pinned
from bakeline.llm.vectors import embeddings, matrix, usable

#: Vectors of one graph, and queries that one task sends through it.
SHARD, STREAM = 16384, 65536
#: Edges that pruning leaves a node, and that it may have before it is pruned.
DEGREE, MOST = 32, 56
#: Nodes that a search holds while building and while answering.
BUILD_BEAM, SEARCH_BEAM = 64, 128
RELAXED = 1.2
#: Stands for a missing vec_id inside tasks, after all others.
NO_ID = 2**63 - 1


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Best-first search from ``entries`` for all queries at once.

    Each step expands every query's nearest node not yet expanded and keeps
    the ``beam`` nearest found; it ends when all kept ones are expanded.
    Returns their indexes and squared distances, nearest first."""
    count = len(queries)
    norms = (points**2).sum(1)
    seen = np.zeros((count, len(points) + 1), bool)
    seen[:, -1] = True
    seen[:, entries] = True
    ids = np.repeat(entries[None], count, 0)
    far = norms[entries] - 2 * queries @ points[entries].T
    done = np.zeros(ids.shape, bool)
    live = np.arange(count)
    while len(live):
        open_far = np.where(done[live], np.inf, far[live])
        best = open_far.argmin(1)
        active = np.isfinite(open_far[np.arange(len(live)), best])
        live, best = live[active], best[active]
        if not len(live):
            break
        done[live, best] = True
        near = edges[ids[live, best]]
        new = ~seen[live[:, None], near]
        seen[live[:, None], near] = True
        near = np.where(new, near, 0)
        gap = np.where(new, norms[near] - 2 * np.einsum("qrd,qd->qr", points[near], queries[live]), np.inf)
        wide = max(0, beam - ids.shape[1])
        if wide:
            grow = ((0, 0), (0, wide))
            ids, far, done = np.pad(ids, grow), np.pad(far, grow, constant_values=np.inf), np.pad(done, grow)
        all_far = np.concatenate([far[live], gap], 1)
        keep = np.argpartition(all_far, beam - 1, 1)[:, :beam]
        far[live] = np.take_along_axis(all_far, keep, 1)
        ids[live] = np.take_along_axis(np.concatenate([ids[live], near], 1), keep, 1)
        done[live] = np.take_along_axis(np.concatenate([done[live], np.zeros(near.shape, bool)], 1), keep, 1)
    order = far.argsort(1)
    ids, far = np.take_along_axis(ids, order, 1), np.take_along_axis(far, order, 1)
    return ids, far + (queries**2).sum(1)[:, None]


def pruned(points: np.ndarray, own: np.ndarray, ids: np.ndarray, far: np.ndarray) -> np.ndarray:
    """Edges for nodes ``own`` out of their candidates, nearest first.

    Takes the nearest candidate and drops those that are nearer to it than to
    the node, by the factor ``RELAXED``, until ``DEGREE`` are taken."""
    far = np.where((ids == own[:, None]) | (ids >= len(points)), np.inf, far)
    vectors = points[np.minimum(ids, len(points) - 1)]
    norms = (vectors**2).sum(2)
    out = np.full((len(own), MOST), len(points), np.int32)
    rows = np.arange(len(own))
    for place in range(DEGREE):
        best = far.argmin(1)
        some = np.isfinite(far[rows, best])
        if not some.any():
            break
        out[some, place] = ids[rows, best][some]
        gap = norms + norms[rows, best][:, None] - 2 * np.einsum("qkd,qd->qk", vectors, vectors[rows, best])
        far = np.where(RELAXED**2 * gap <= far, np.inf, far)
        far[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Edges of each node and the nodes where searches start.

    Points join in random order, in batches no larger than what is there:
    a search finds their candidates, pruning picks their edges, and each
    edge's end gets the way back, pruned again where that is too many. An
    index equal to the number of points stands for no edge."""
    size = len(points)
    draw = np.random.default_rng(seed)
    order = draw.permutation(size)
    entries = order[: min(size, 16)]
    edges = np.full((size + 1, MOST), size, np.int32)
    edges[entries, : len(entries)] = entries
    at = len(entries)
    while at < size:
        own = order[at : at + min(at, 512)]
        ids, far = beam_search(points, edges, entries, points[own], BUILD_BEAM)
        ids = np.where(np.isfinite(far), ids, size)
        beside = ((points[own] ** 2).sum(1)[:, None] + (points[own] ** 2).sum(1) - 2 * points[own] @ points[own].T).clip(0)
        near = np.argsort(beside, 1)[:, : min(len(own), DEGREE)]  # those that join together
        ids, far = np.concatenate([ids, own[near]], 1), np.concatenate([far, np.take_along_axis(beside, near, 1)], 1)
        edges[own] = pruned(points, own, ids, far)
        start, end = np.repeat(own, MOST), edges[own].ravel()
        start, end = start[end < size], end[end < size]
        by_end = np.argsort(end, kind="stable")
        start, end = start[by_end], end[by_end]
        ends, first, number = np.unique(end, return_index=True, return_counts=True)
        more = np.full((len(ends), number.max()), size, np.int64)
        more[np.repeat(np.arange(len(ends)), number), np.arange(len(end)) - np.repeat(first, number)] = start
        for a in range(0, len(ends), 512):
            some = ends[a : a + 512]
            both = np.sort(np.concatenate([edges[some], more[a : a + 512]], 1), 1)
            both[:, 1:][both[:, 1:] == both[:, :-1]] = size
            both = np.sort(both, 1)[:, : max(MOST, int((both < size).sum(1).max()))]
            full = (both < size).sum(1) > MOST
            edges[some[~full]] = both[~full, :MOST]
            if full.any():
                gap = ((points[np.minimum(both[full], size - 1)] - points[some[full], None]) ** 2).sum(2)
                edges[some[full]] = pruned(points, some[full], both[full], gap)
        at += len(own)
    return edges, entries


def _flat(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Add a coordinate that makes all norms equal: the nearest points then
    have the largest inner products."""
    extra = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.concatenate([vectors, extra[:, None]], 1).astype(np.float32)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner products per query.

    Both have row, vec_id and embedding; a query never finds its own row.
    Random shards of about ``SHARD`` vectors get a graph each, and every query
    searches every shard. A task loads its graph once and lets up to about
    ``STREAM`` queries pass, a batch at a time. Returns query_id, rank from 1,
    vec_id and score, computed in double precision from the stored vectors;
    ties go to the smaller vec_id, and a row without one comes last."""
    shards = max(1, round(vectors.count() / SHARD))

    def built(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("row")
        x = np.stack(part["embedding"].to_numpy()).astype(np.float64)
        edges, entries = build_graph(_flat(x, np.sqrt((x**2).sum(1).max())))
        held = {"shard": part["shard"].iloc[0], "size": x.shape[1], "rows": part["row"].to_numpy().tobytes(), "ids": part["vec_id"].to_numpy(np.int64).tobytes()}
        return pd.DataFrame([held | {"points": x.tobytes(), "edges": edges.tobytes(), "entries": entries.astype(np.int64).tobytes()}])

    def answers(graph: dict, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The nearest rows of one graph for a batch of queries."""
        rows, ids = np.frombuffer(graph["rows"], np.int64), np.frombuffer(graph["ids"], np.int64)
        entries, edges = np.frombuffer(graph["entries"], np.int64), np.frombuffer(graph["edges"], np.int32).reshape(-1, MOST)
        x, points = graph["x"], graph["flat"]
        for at in range(0, asked.num_rows, 512):
            some = asked.slice(at, 512)
            row, name, vectors = some.column("row").to_numpy(), some.column("vec_id").to_numpy(), matrix(some.column("embedding"))
            ahead = np.concatenate([vectors, np.zeros((len(vectors), 1))], 1).astype(np.float32)
            found, far = beam_search(points, edges, entries, ahead, max(SEARCH_BEAM, k + 1))
            query, place = np.nonzero(np.isfinite(far))
            hit = found[query, place]
            other = row[query] != rows[hit]
            query, hit = query[other], hit[other]
            score = (x[hit] * vectors[query]).sum(1)
            order = np.lexsort((ids[hit], -score, query))
            query, hit, score = query[order], hit[order], score[order]
            top = np.arange(len(query)) - np.searchsorted(query, query) < k
            columns = (row[query[top]], name[query[top]], ids[hit[top]], score[top])
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in columns], names=["row", "query_id", "vec_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph: dict = {}
        for batch in batches:
            heads = np.flatnonzero(batch.column("graph").is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([0, *heads], [*heads, batch.num_rows]):
                if start in heads:
                    graph = batch.column("graph")[start].as_py()
                    x = np.frombuffer(graph["points"]).reshape(-1, graph["size"])
                    graph |= {"x": x, "flat": _flat(x, np.sqrt((x**2).sum(1).max()))}
                    start += 1
                yield from answers(graph, batch.slice(start, end - start))

    named = vectors.withColumn("vec_id", F.coalesce("vec_id", F.lit(NO_ID)))
    dealt = named.withColumn("shard", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int"))
    kinds = "shard int, size int, rows binary, ids binary, points binary, edges binary, entries binary"
    graphs = pinned(dealt.repartition(shards, "shard").groupBy("shard").applyInPandas(built, kinds))
    streams = max(1, round(queries.count() / STREAM))
    every = F.explode(F.sequence(F.lit(0), F.lit(streams - 1))).alias("stream")
    loaded = graphs.select("shard", every, F.struct("size", "rows", "ids", "points", "edges", "entries").alias("graph"))
    asked = queries.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.pmod(F.xxhash64("row", F.lit(1)), F.lit(streams)).cast("int").alias("stream"),
        "row", "vec_id", "embedding",
    )
    sent = loaded.unionByName(asked, allowMissingColumns=True).repartition(shards * streams, "shard", "stream")
    in_order = sent.sortWithinPartitions("shard", "stream", F.col("graph").isNull())  # each graph before its queries
    found = in_order.mapInArrow(search, "row bigint, query_id bigint, vec_id bigint, score double")
    best = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.nullif("vec_id", F.lit(NO_ID)).alias("vec_id"), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth vec_id."""
    rows = pinned(usable(embeddings(spark, data_dir)).withColumn("row", F.monotonically_increasing_id()))
    return nearest(rows, rows.where(F.col("vec_id") % 20 == 0))
