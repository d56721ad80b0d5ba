"""Incremental loading of extract files as they land.

Files arrive whole, in any order and batch sizes. Each micro-batch parses its
files with the batch rules of ``bakeline.sources.extracts``, skips files an
earlier batch already loaded, and writes the new rows and statuses under the
batch id. Writing each batch's partition with dynamic overwrite makes a
replayed batch idempotent; the checkpoint records which input files were
consumed. Together, a stop at any point and a restart neither reload nor
skip a file, and the fact table equals the full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.sources import extracts
from bakeline.sources.tables import EXTRACT_LINES_SCHEMA
from bakeline.streaming.sinks import BATCH, read_or_empty, run_until_caught_up

STATUS_SCHEMA = "file_name string, target_table string, status string, rows_loaded bigint, error string"


def read_lines_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed extract lines as a stream of Parquet files."""
    reader = spark.readStream.schema(EXTRACT_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


def batch_loader(folder: str):
    """``foreachBatch`` function loading the files of one micro-batch."""

    def load(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        lines = lines.dropDuplicates(["file_name", "line_no"]).persist()  # a file may land twice at once
        status = extracts.extract_load_status(lines)
        earlier = read_or_empty(spark, f"{folder}/status", STATUS_SCHEMA + ", batch_id bigint")
        done = earlier.where((F.col("status") == "loaded") & (F.col(BATCH) < batch_id)).select("file_name")
        new_status = status.join(done, "file_name", "left_anti").cache()
        _write_batch(new_status, f"{folder}/status", batch_id)
        for _, table in extracts.KINDS:
            rows = extracts.loaded_rows(lines, table, new_status)
            _write_batch(rows, f"{folder}/{table}", batch_id)
        new_status.unpersist()
        lines.unpersist()

    return load


def start_incremental_load(lines: DataFrame, folder: str, trigger: dict | None = None):
    """Start the incremental load; its checkpoint and tables live in ``folder``."""
    return (
        lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(batch_loader(folder))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def read_loaded_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows loaded so far, with their file and line."""
    cols = ", ".join(
        ["file_name string", "line_no bigint"]
        + [f"{c} {t if t != 'timestamp' else 'timestamp_ntz'}" for _, c, t in extracts.COLUMNS["state_log"]]
    )
    return read_or_empty(spark, f"{folder}/state_log", cols + ", batch_id bigint").drop(BATCH)


def incremental_extract_load(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Load landed files not loaded before; return the accumulated fact table."""
    run_until_caught_up(start_incremental_load(read_lines_stream(spark, source, max_files_per_trigger), folder))
    return read_loaded_facts(spark, folder)
