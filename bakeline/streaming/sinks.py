"""Durable, restart-safe outputs for streaming queries.

Aggregating streams run in update mode: each micro-batch emits the current
values of the groups it changed. ``changelog_writer`` appends those rows to
a table partitioned by batch id; writing with dynamic partition overwrite
makes a replayed batch (after a failure) rewrite its own partition, so every
batch lands exactly once. ``latest_rows`` reads the newest row per key.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bakeline.sources.store import work_root
from bakeline.sources.tables import path_exists

BATCH = "batch_id"
# Bumped whenever a stream's state or output layout changes, so a changed
# query starts a fresh checkpoint instead of resuming an incompatible one.
STREAM_LAYOUT_VERSION = 2


def changelog_writer(path: str):
    """``foreachBatch`` function appending a batch's rows under its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(path)
        )

    return write


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``, or an empty frame when nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def latest_rows(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Newest row per key over all batches of a changelog.

    Older versions drop out before the shuffle, so a key that changed in every
    batch sends one row per task."""
    columns = [c for c in changelog.columns if c != BATCH]
    newest = [F.max_by(c, BATCH).alias(c) for c in columns if c not in keys]
    return changelog.groupBy(*keys).agg(*newest).select(*columns)


def stream_folder(spark: SparkSession, name: str, source: str) -> str:
    """Stable folder for a stream's checkpoint and output under the shared root.

    It depends on the query, its layout version and its source, so running
    the same query on the same source again resumes from its checkpoint.
    """
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streams/{name}-v{STREAM_LAYOUT_VERSION}-{tag}"


def run_until_caught_up(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has drained its source."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
