"""Helpers that several operators of this subpackage use."""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.sources.store import work_root

#: A word: a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def _remove(path: str) -> None:
    """Delete a folder that ``pinned`` made, if the session still runs."""
    sc = SparkContext._active_spark_context
    if sc is not None and sc._jsc is not None:
        target = sc._jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(sc._jsc.hadoopConfiguration()).delete(target, True)


def pinned(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This computes it once, cuts its lineage and survives the loss of any
    executor. The folder is new for each call and goes when the program ends.
    """
    path = f"{work_root(df.sparkSession)}/pinned-{uuid.uuid4().hex}"
    df.write.parquet(path)
    atexit.register(_remove, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc_fold(key: Column, folds: int) -> Column:
    """Fold number of a row: crc32 of the key's text modulo ``folds``; a null
    key falls in fold 0."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds, F.lit(0))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column and the offsets of its rows; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def blocks(offsets: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``size`` bytes each, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield row, end
        row = end


def few_rows(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """Cut batches into smaller ones, to hold less of their texts at once."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def sums_by_row(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive offsets; an empty row gives 0."""
    out = np.zeros(len(offsets) - 1, np.float64)
    full = np.flatnonzero(offsets[1:] > offsets[:-1])
    if len(full):
        out[full] = np.add.reduceat(values, offsets[full], dtype=np.float64)
    return out


def word_hashes(raw: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hash of each run of ``size`` bytes from ``start``, over the whole run."""
    first = np.cumsum(size) - size
    within = np.arange(size.sum()) - np.repeat(first, size)
    powers = np.cumprod(np.full(size.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
    values = (raw[np.repeat(start, size) + within].astype(np.uint64) + np.uint64(1)) * powers[within]
    return np.add.reduceat(values, first) if len(first) else np.zeros(0, np.uint64)


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` indexes over links a-b."""
    label = np.arange(size)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, label[a], low)
        np.minimum.at(after, label[b], low)
        after = after[after]
        if np.array_equal(after, label):
            return label
        label = after
