"""Helpers for tables of embedding vectors (vec_id, embedding)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embeddings table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").select("vec_id", "embedding")


def usable(vectors: DataFrame) -> DataFrame:
    """Vectors that a comparison can use.

    Leaves out those that are null or zero, hold a null or a non-finite
    number, or have another length than most."""

    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    sound = vectors.where(F.forall("embedding", finite) & F.exists("embedding", lambda x: x != 0))
    usual = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (usual[0] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as rows of doubles."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1).astype(np.float64)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, size: int = 1 << 15) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no key's rows are split.

    Yields tables of about ``size`` rows with the offsets of their groups. A
    larger group is looked at again only once its rows have doubled."""

    def cut(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])

    held: list[pa.RecordBatch] = []
    rows, enough = 0, size
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            rows += batch.num_rows
        if rows >= enough:
            table = pa.Table.from_batches(held)
            at = cut(table)
            if len(at) > 2:
                yield table.slice(0, at[-2]), at[:-1]
            held = table.slice(at[-2]).combine_chunks().to_batches()
            rows = sum(x.num_rows for x in held)
            enough = max(size, 2 * rows)
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)
