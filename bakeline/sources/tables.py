"""The star schema and how to read it.

``state_log`` is the fact table: one row per machine per state interval, with
no row id. ``machines``, ``products`` and ``target_speeds`` are dimensions;
``extract_lines`` holds landed CSV extracts, one row per text line.
Every column is nullable so that dirty rows reach the audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_COLUMNS = (
    "machine",
    "start_date_time",
    "end_date_time",
    "duration",
    "total_biscuits_made",
    "good_made_biscuits",
    "oee_category",
    "product",
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("machine", T.StringType()),
        T.StructField("start_date_time", T.TimestampNTZType()),
        T.StructField("end_date_time", T.TimestampNTZType()),
        T.StructField("duration", T.DoubleType()),
        T.StructField("total_biscuits_made", T.LongType()),
        T.StructField("good_made_biscuits", T.LongType()),
        T.StructField("oee_category", T.StringType()),
        T.StructField("product", T.StringType()),
    ]
)

MACHINES_SCHEMA = T.StructType(
    [
        T.StructField("machine_name", T.StringType()),
        T.StructField("machine_type", T.StringType()),
    ]
)

PRODUCTS_SCHEMA = T.StructType(
    [
        T.StructField("product_name", T.StringType()),
        T.StructField("bsicuits_per_pallet", T.LongType()),
        T.StructField("biscuits_per_pack", T.LongType()),
        T.StructField("biscuits_per_case", T.LongType()),
        T.StructField("biscuits_per_pallet", T.LongType()),
    ]
)

TARGETS_SCHEMA = T.StructType(
    [
        T.StructField("machine", T.StringType()),
        T.StructField("product", T.StringType()),
        T.StructField("target_biscuits_per_hour", T.LongType()),
    ]
)

MACHINE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("machine_name", T.StringType()),
        T.StructField("line_name", T.StringType()),
    ]
)

EXTRACT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "state_log": LOG_SCHEMA,
    "machines": MACHINES_SCHEMA,
    "machine_lines": MACHINE_LINES_SCHEMA,
    "products": PRODUCTS_SCHEMA,
    "target_speeds": TARGETS_SCHEMA,
    "extract_lines": EXTRACT_LINES_SCHEMA,
}

STAR_TABLES = ("state_log", "machines", "products", "target_speeds")


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there. Any other trouble raises."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(target)


def read_table(spark: SparkSession, data_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read one stored table.

    With ``declared`` the table is read with its declared schema, which skips
    footer-based inference on a large directory and keeps column types
    stable. Profiles pass ``declared=False`` to see the schema as stored.
    """
    reader = spark.read
    if declared and name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables by name."""
    return {n: read_table(spark, data_dir, n) for n in names}
