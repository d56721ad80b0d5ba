"""Keeping the data audit of landed extracts up to date.

Each batch of files is reduced to counts: nulls per column, broken rules, and
how often each key, name and whole row occurs. Counts of different files add
up, so the findings over all files follow from the stored counts, and no file
is read twice. Batches are written and replayed as in ``extract_stream``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.functions.keys import is_padded, norm_key, pad_key
from bakeline.operators.quality import PADDED_COLUMNS
from bakeline.plans.audit import LOGIC_FINDINGS
from bakeline.sources import extracts
from bakeline.sources.store import TableStore
from bakeline.sources.tables import LOG_COLUMNS, STAR_TABLES
from bakeline.streaming.extract_stream import STATUS_SCHEMA, _write_batch, read_lines_stream
from bakeline.streaming.sinks import BATCH, read_or_empty, run_until_caught_up

COUNTS_SCHEMA = "kind string, table_name string, column_name string, value string, n long, batch_id bigint"
#: The name column of each dimension and the log column that refers to it.
DIMENSIONS = {"machines": ("machine_name", "machine"), "products": ("product_name", "product")}


def _row_text() -> Column:
    """A log row as it compares with others: in full, but for case and trailing
    spaces, shortened to a digest."""
    cells = [pad_key(c) if c in ("machine", "oee_category", "product") else F.col(c).cast("string") for c in LOG_COLUMNS]
    return F.sha2(F.to_json(F.struct(*[c.alias(n) for n, c in zip(LOG_COLUMNS, cells)])), 256)


def table_counts(table: str, rows: DataFrame) -> DataFrame:
    """Everything the audit needs to know of some rows of a table, as counts."""
    found = []

    def add(kind: str, column: str | None, value: Column, keep: Column = F.lit(True)) -> None:
        found.append(F.struct(F.lit(kind).alias("kind"), F.lit(column).cast("string").alias("column_name"), value.cast("string").alias("value"), keep.alias("keep")))

    for column in (c for _, c, _ in extracts.COLUMNS[table]):
        add("null", column, F.lit(None), F.isnull(column))
    for of, column in PADDED_COLUMNS:
        if of == table:
            add("padded", column, F.col(column), is_padded(column))
    if table == "state_log":
        for finding, broken in LOGIC_FINDINGS:
            add("logic", None, F.lit(finding), broken())
        add("row", None, _row_text())
        for _, column in DIMENSIONS.values():
            add("used", column, norm_key(column))
    elif table in DIMENSIONS:
        name, column = DIMENSIONS[table]
        add("key", name, pad_key(name))
        add("listed", column, norm_key(name), F.col(name).isNotNull())
    cells = rows.select(F.inline(F.array(*found))).where("keep")
    return cells.groupBy("kind", F.lit(table).alias("table_name"), "column_name", "value").agg(F.count("*").alias("n"))


def findings(counts: DataFrame) -> DataFrame:
    """The full audit, as ``data_quality_audit`` gives it, from stored counts."""
    spark = counts.sparkSession
    sums = counts.groupBy("kind", "table_name", "column_name", "value").agg(F.sum("n").alias("n"))

    def of(kind: str) -> DataFrame:
        return sums.where(F.col("kind") == kind)

    def shown(rows: DataFrame, section: str, finding: str | Column, count: Column = F.lit(None)) -> DataFrame:
        finding = F.lit(finding) if isinstance(finding, str) else finding
        return rows.select(F.lit(section).alias("section"), "table_name", "column_name", finding.alias("finding"), "value", count.cast("long").alias("count"))

    none = F.lit(None).cast("string")
    tables = spark.createDataFrame([(t,) for t in STAR_TABLES], "table_name string").withColumns({"column_name": none, "value": none})
    rules = spark.createDataFrame([(name,) for name, _ in LOGIC_FINDINGS], "finding string")
    log = {"table_name": F.lit("state_log"), "column_name": none}
    broken = rules.join(of("logic").select(F.col("value").alias("finding"), "n"), "finding", "left").withColumns({**log, "value": none})
    groups = of("row").agg(F.count_if(F.col("n") > 1).alias("n")).withColumns({**log, "value": none})
    listed = of("listed").select("column_name", "value")
    return reduce(DataFrame.unionByName, [
        shown(of("null"), "nulls", "null_cells", F.col("n")),
        shown(tables.join(of("null"), "table_name", "left_anti"), "nulls", "no_nulls", F.lit(0)),
        shown(groups, "duplicates", "duplicate_groups", F.col("n")),
        shown(of("key").where("n > 1"), "duplicates", "repeated_key", F.col("n")),
        shown(broken, "logic", F.col("finding"), F.coalesce("n", F.lit(0))),
        shown(of("padded"), "padding", "padded_value"),
        shown(of("used").join(listed, ["column_name", "value"], "left_anti"), "references", "orphan_key"),
    ])


def batch_auditor(folder: str, store: TableStore):
    """``foreachBatch`` function that adds the new files of a batch to the audit."""

    def audit(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        earlier = read_or_empty(spark, f"{folder}/status", STATUS_SCHEMA + ", batch_id bigint").where(F.col(BATCH) < batch_id)
        lines = lines.dropDuplicates(["file_name", "line_no"]).join(earlier.select("file_name"), "file_name", "left_anti").persist()
        status = extracts.extract_load_status(lines).persist()
        counts = [table_counts(t, extracts.loaded_rows(lines, t, status)) for t in STAR_TABLES]
        _write_batch(reduce(DataFrame.unionByName, counts), f"{folder}/counts", batch_id)
        _write_batch(status, f"{folder}/status", batch_id)
        store.replace(findings(read_or_empty(spark, f"{folder}/counts", COUNTS_SCHEMA)), "incremental_audit")
        status.unpersist()
        lines.unpersist()

    return audit


def incremental_audit(spark: SparkSession, source: str, folder: str, store: TableStore, max_files_per_trigger: int | None = None) -> DataFrame:
    """Audit the files not seen before; return the findings over all so far.

    After a stop, the checkpoint in ``folder`` tells which batch to go on with;
    a batch that was under way is done again and replaces what it had written."""
    lines = read_lines_stream(spark, source, max_files_per_trigger)
    query = lines.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(batch_auditor(folder, store))
    run_until_caught_up(query.trigger(availableNow=True).start())
    return findings(read_or_empty(spark, f"{folder}/counts", COUNTS_SCHEMA))
