"""Reading CSV extracts straight from files.

Each file becomes its lines as rows of ``(file_name, line_no, line)``, the
shape every extract job reads, so files on disk and lines already landed in
a table load by the same rules.

Files are read line by line and stay splittable: a large file is read by
many tasks. Line numbers are exact: within one split, lines keep their
order and take consecutive row ids; each split's first line number is the
count of lines in the file's earlier splits, found on a summary with one
row per file split. Lines are separated by ``\\n`` only, so carriage returns
stay in the text for the extract rules to handle; the line reader drops a
byte-order mark at the start of a file (as the header rules would); a final
newline does not make an extra line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_extract_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Lines of the CSV files at ``paths`` (files, folders or globs)."""
    raw = spark.read.option("lineSep", "\n").text(paths)
    lines = raw.select(
        F.input_file_name().alias("_path"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = lines.groupBy("_path", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_id").alias("_first")
    )
    w = Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn(
        "_before", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = lines.join(splits, ["_path", "_block"], "inner")
    name = F.regexp_extract(F.col("_path"), r"[^/]+$", 0)
    return numbered.select(
        # File paths arrive URI-encoded; a literal plus sign must stay one.
        F.url_decode(F.regexp_replace(name, r"\+", "%2B")).alias("file_name"),
        (F.col("_before") + (F.col("_id") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
