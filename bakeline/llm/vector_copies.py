"""Near-duplicate vectors, found with randomised-rotation binary codes."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.llm.components import components
from bakeline.llm.shared import pinned, roots
from bakeline.llm.vectors import embeddings, matrix, usable, whole_groups

#: Members that a bucket should have, and may have before tasks share it.
BUCKET, LARGEST = 48, 4096


def rotation(size: int, bits: int, seed: int = 11) -> np.ndarray:
    """Random orthogonal rotations side by side, ``bits`` columns at least."""
    draw = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(draw.normal(size=(size, size)))[0] for _ in range(math.ceil(bits / size))], 1)


def miss_chance(count: int) -> float:
    """Chance allowed for losing a pair right at the threshold, by the number
    of vectors: so small that of all their pairs less than one is lost, even if
    every pair is that near."""
    return 1 / max(100, count) ** 2


def buckets_for(count: int, threshold: float) -> tuple[int, int]:
    """Bits of a bucket's key and number of tables, by the number of vectors.

    A bit differs with the angle's share of a half turn, so ``threshold``
    fixes how many tables it takes to keep to ``miss_chance``."""
    bits = int(np.clip(round(math.log2(max(2, count) / BUCKET)), 4, 30))
    same = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss_chance(count)) / math.log(1 - same))


def close_pairs(x: np.ndarray, codes: np.ndarray, turned: np.ndarray, side: np.ndarray, threshold: float, errors: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors with a cosine of ``threshold`` or more.

    A code holds the signs of the rotated vector. Its product with another
    rotated vector, divided by the stored factor (its product with its own),
    is an unbiased estimate of their inner product. Only pairs whose estimate
    is at most ``errors`` standard errors below the threshold are recomputed,
    in double precision. With two sides, pairs go from one to the other."""
    factor = (codes * turned).sum(1)
    cosine = factor / np.sqrt(codes.shape[1] * (turned**2).sum(1))
    spread = math.sqrt(1 - threshold**2) * np.sqrt(1 - cosine**2) / cosine / math.sqrt(codes.shape[1] - 1)
    bound = threshold - errors * spread
    found = []
    for at in range(0, len(x), 512):
        estimate = codes[at : at + 512] @ turned[at:].T / factor[at : at + 512, None]
        a, b = np.nonzero(estimate >= bound[at : at + 512, None])
        a, b = a + at, b + at
        keep = (a < b) & ((side[a] != side[b]) | (side[0] == side[-1]))
        a, b = a[keep], b[keep]
        exact = (x[a] * x[b]).sum(1) >= threshold
        found.append((a[exact], b[exact]))
    return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])


def vector_links(classes: DataFrame, threshold: float) -> DataFrame:
    """Links among distinct vectors (row, n_rows, embedding).

    Returns (a, links, b): per bucket and vector the number of rows it is newly
    linked to and one vector that it hangs on. A pair counts only in the first
    table where it shares a bucket. Buckets of more than ``LARGEST`` members
    are dealt to several tasks, each comparing two parts of them."""
    first = classes.select("embedding").first()
    size = len(first[0]) if first else 1
    count = classes.count()
    bits, tables = buckets_for(count, threshold)
    errors = math.sqrt(-2 * math.log(miss_chance(count)))  # a normal error is larger with half that chance at most
    turn = rotation(size, max(bits * tables, 4 * size))
    narrow, kind = (np.int16, "smallint") if bits < 16 else (np.int32, "int")  # keys travel with each vector

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            signs = (matrix(batch.column(2)) @ turn[:, : bits * tables] > 0).reshape(-1, tables, bits)
            keys = signs @ (1 << np.arange(bits))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(keys.astype(narrow)), pa.list_(pa.from_numpy_dtype(narrow)))], names=[*batch.schema.names, "keys"])

    marked = pinned(classes.select("row", "n_rows", "embedding").mapInArrow(coded, f"row bigint, n_rows bigint, embedding array<float>, keys array<{kind}>"))
    posts = marked.select("*", F.posexplode("keys").alias("place", "key"))
    # Written first, so that its size is known: while it is small, the vectors needn't move to meet it.
    large = pinned(marked.select(F.posexplode("keys").alias("place", "key")).groupBy("place", "key").count().where(F.col("count") > LARGEST))
    parts = F.coalesce(F.ceil(F.col("count") / LARGEST), F.lit(1)).cast("int")
    dealt = posts.join(large, ["place", "key"], "left").withColumn("parts", parts)
    dealt = dealt.withColumn("side", F.pmod(F.hash("row"), "parts")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    cell = F.xxhash64("place", "key", F.least("side", "other"), F.greatest("side", "other"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = turn[:, : 4 * size].astype(np.float32)
        for table, at in whole_groups(batches, "cell"):
            row, n_rows, place, side = (table.column(c).to_numpy() for c in ("row", "n_rows", "place", "side"))
            x = matrix(table.column("embedding"))
            x /= np.sqrt((x**2).sum(1))[:, None]
            turned = x.astype(np.float32) @ wide
            codes = np.where(turned > 0, np.float32(1), np.float32(-1))
            keys = table.column("keys").combine_chunks().flatten().to_numpy().reshape(len(row), -1)
            out = []
            for i, j in zip(at[:-1].tolist(), at[1:].tolist()):
                if j - i < 2:
                    continue
                a, b = close_pairs(x[i:j], codes[i:j], turned[i:j], side[i:j], threshold, errors)
                if place[i]:
                    new = ~(keys[i + a, : place[i]] == keys[i + b, : place[i]]).any(1)
                    a, b = a[new], b[new]
                if len(a):
                    links = np.bincount(a, n_rows[i + b], j - i) + np.bincount(b, n_rows[i + a], j - i)
                    hit = np.flatnonzero(links)
                    out.append((row[i + hit], links[hit].astype(np.int64), row[i + roots(j - i, a, b)[hit]]))
            if out:
                columns = [pa.array(np.concatenate([o[k] for o in out])) for k in range(3)]
                yield pa.RecordBatch.from_arrays(columns, names=["a", "links", "b"])

    sent = dealt.select(cell.alias("cell"), "row", "n_rows", "embedding", "keys", "place", "side")
    return sent.repartition("cell").sortWithinPartitions("cell", "side", "row").mapInArrow(linked, "a bigint, links bigint, b bigint")


def near_vectors(vectors: DataFrame, threshold: float = 0.95) -> DataFrame:
    """Links and component of every vector: vec_id, n_links, component_id, kept.

    ``vectors`` has vec_id and embedding. Two rows are linked if their cosine
    is ``threshold`` or more; equal vectors are compared once. Vectors that
    ``usable`` leaves out link with nothing. The smallest vec_id in reach
    names the component, and its rows are kept. Less than one link is expected
    to be lost among all vectors (see ``miss_chance``); no pair below the
    threshold is linked."""
    vectors = vectors.select("vec_id", "embedding")
    classes = usable(vectors).groupBy("embedding").agg(F.count("*").alias("n_rows"), F.min("vec_id").alias("first"))
    classes = pinned(classes.withColumn("row", F.monotonically_increasing_id()))
    links = pinned(vector_links(classes, threshold))
    totals = links.groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    rooted = classes.join(components(links.select("a", "b")).withColumnRenamed("node", "row"), "row", "left").join(totals, "row", "left")
    rooted = pinned(rooted.withColumn("root", F.coalesce("root", "row")))
    least = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    told = rooted.join(least, "root").select("embedding", (F.coalesce("links", F.lit(0)) + F.col("n_rows") - 1).alias("n_links"), "component_id")
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(told, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def vector_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings at a cosine of 0.95."""
    return near_vectors(embeddings(spark, data_dir))
