"""Loading extracts into the star tables, and the nightly batch.

``load_extracts`` replaces each star table with the rows of the loaded files
that feed it and records a status per file. A table no loaded file feeds
keeps its earlier contents. New rows are computed and materialised before a
table is replaced, so a failing load never leaves a half-written table.

``nightly_oee_refresh`` runs the load, then the scorecard and the production
reports over the freshly loaded tables, replacing every result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.operators import kpis
from bakeline.plans.scorecard import quality_scorecard
from bakeline.sources import extracts
from bakeline.sources.csv_files import read_extract_files
from bakeline.sources.store import TableStore, VersionedTable
from bakeline.sources.tables import LOG_COLUMNS, SCHEMAS

STATUS_TABLE = "extract_load_status"


def load_extracts(lines: DataFrame, store: TableStore) -> dict[str, int]:
    """Load all landed extracts into the store; return rows per written table."""
    store.create_namespace()
    store.replace(extracts.extract_load_status(lines), STATUS_TABLE)
    status = store.read(STATUS_TABLE)
    fed = {
        r["target_table"]
        for r in status.where(F.col("status") == "loaded").select("target_table").distinct().collect()
    }
    counts: dict[str, int] = {}
    for _, table in extracts.KINDS:
        if table in fed or not store.exists(table):
            rows = extracts.loaded_rows(lines, table, status)
            if table not in fed:
                rows = rows.limit(0)
            counts[table] = store.replace(rows, table)
        else:
            counts[table] = store.read(table).count()
    return counts


def star_from_store(store: TableStore) -> dict[str, DataFrame]:
    """The star tables as loaded, without lineage columns."""
    return {
        name: store.read(name).select(*[f.name for f in SCHEMAS[name].fields])
        for name in ("state_log", "machines", "products", "target_speeds")
    }


def nightly_oee_refresh(lines: DataFrame, store: TableStore) -> DataFrame:
    """Load, audit and report; one row per written table with its row count."""
    counts = load_extracts(lines, store)
    t = star_from_store(store)
    log = t["state_log"].select(*LOG_COLUMNS)
    reports = {
        "quality_scorecard": quality_scorecard(log, t["machines"], t["products"]),
        "kpi_summary": kpis.kpi_summary(log),
        "machine_performance": kpis.machine_performance(log, t["target_speeds"]),
        "downtime_by_cause": kpis.downtime_by_cause(log),
        "category_breakdown": kpis.category_breakdown(log),
    }
    for name, df in reports.items():
        counts[name] = store.replace(df, name)
    spark = lines.sparkSession
    return spark.createDataFrame(
        [(k, int(v)) for k, v in counts.items()], "output_name string, row_count bigint"
    )


def load_extract_files(spark, paths: str | list[str], store: TableStore) -> dict[str, int]:
    """Load CSV extract files from disk (files, folders or globs) into the store."""
    return load_extracts(read_extract_files(spark, paths), store)


def nightly_refresh_from_files(spark, paths: str | list[str], store: TableStore) -> DataFrame:
    """The nightly batch over CSV extract files on disk."""
    return nightly_oee_refresh(read_extract_files(spark, paths), store)


def manifest_status(status: DataFrame, expected_files: list[str]) -> DataFrame:
    """Load status with one ``missing`` row per expected file that did not land."""
    spark = status.sparkSession
    expected = spark.createDataFrame([(f,) for f in expected_files], "file_name string")
    missing = expected.join(status.select("file_name"), "file_name", "left_anti").select(
        "file_name",
        extracts.target_table(F.col("file_name")).alias("target_table"),
        F.lit("missing").alias("status"),
        F.lit(0).cast("bigint").alias("rows_loaded"),
        F.lit("file not found").alias("error"),
    )
    return status.unionByName(missing)


def load_manifest(spark, folder: str, expected_files: list[str], store: TableStore) -> DataFrame:
    """Load the extract files in ``folder``; report expected files that are absent.

    Present files load as in ``load_extracts``; the returned status adds a
    ``missing`` row for each expected file name not found, and loading goes
    on without it.
    """
    load_extract_files(spark, folder, store)
    return manifest_status(store.read(STATUS_TABLE), expected_files)


def publish_fact_loads(lines: DataFrame, store: TableStore, keep: int = 3) -> VersionedTable:
    """Publish the fact table anew with each date's extracts, earliest first.

    The files dated the same in their names form one load; a date whose files
    all fail gives none. All files are parsed in one pass, before the loads."""
    facts = extracts.of_kind(lines, "state_log")
    status = pinned_status(extracts.extract_load_status(facts), store)
    date = F.regexp_extract("file_name", "^fact_([0-9]{8})_", 1)
    rows = extracts.loaded_rows(facts, "state_log", status).withColumn("load_date", date)
    store.replace(rows, "fact_loads", partition_by=["load_date"])
    staged = store.read("fact_loads", rows.schema)
    table = VersionedTable(store, "fact", keep, restart=True)
    dates = status.where(F.col("status") == "loaded").select(date.alias("date")).distinct().orderBy("date").collect()
    for row in dates:
        table.publish(staged.where(F.col("load_date") == row.date).drop("load_date"), row.date)
    return table


def pinned_status(status: DataFrame, store: TableStore) -> DataFrame:
    """The status per file, written once and read back."""
    store.replace(status, STATUS_TABLE)
    return store.read(STATUS_TABLE)
