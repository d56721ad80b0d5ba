"""The full data audit as one findings table.

Sections, each in the same six-column shape:

* ``nulls``: null cells per table and column, or one ``no_nulls`` row for a
  clean table; a missing table is reported here as ``missing_table``;
* ``duplicates``: duplicate log groups (present at zero) and repeated keys
  in the machine and product dimensions;
* ``logic``: counts of reversed intervals, good above total, non-positive
  durations and negative output (present at zero);
* ``padding``: every padded name value;
* ``references``: every orphan machine and product key of the log.

Checks that need a missing table are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.operators import profiling, quality, rules
from bakeline.operators.quality import (
    DUPLICATE_GROUP_COUNT_SQL as _DGC,
    DUPLICATE_MACHINE_KEYS_SQL as _DMK,
    DUPLICATE_PRODUCT_KEYS_SQL as _DPK,
    ORPHAN_MACHINES_SQL as _OM,
    ORPHAN_PRODUCTS_SQL as _OP,
    PADDED_VALUES_SQL as _PV,
)
from bakeline.sources.extracts import loaded_rows_sql
from bakeline.sources.tables import SCHEMAS as _SCHEMAS, STAR_TABLES as _STAR

AUDIT_COLUMNS = ("section", "table_name", "column_name", "finding", "value", "count")


def _shape(
    df: DataFrame,
    section: str,
    table: Column | str,
    column: Column | None,
    finding: Column | str,
    value: Column | None,
    count: Column | None,
) -> DataFrame:
    def lit(c):
        return F.lit(c) if isinstance(c, str) else c

    return df.select(
        F.lit(section).alias("section"),
        lit(table).cast("string").alias("table_name"),
        (column if column is not None else F.lit(None)).cast("string").alias("column_name"),
        lit(finding).cast("string").alias("finding"),
        (value if value is not None else F.lit(None)).cast("string").alias("value"),
        (count if count is not None else F.lit(None)).cast("bigint").alias("count"),
    )


def _nulls_section(name: str, df: DataFrame) -> DataFrame:
    prof = profiling.table_null_profile(name, df)
    with_nulls = _shape(
        prof.where(F.col("null_count") > 0),
        "nulls", F.col("table_name"), F.col("column_name"), "null_cells", None, F.col("null_count"),
    )
    clean = _shape(
        prof.agg(F.max("null_count").alias("m")).where(F.coalesce(F.col("m"), F.lit(0)) == 0),
        "nulls", name, None, "no_nulls", None, F.lit(0),
    )
    return with_nulls.unionByName(clean)


LOGIC_FINDINGS = (
    ("end_before_start", rules.end_before_start),
    ("good_exceeds_total", rules.good_exceeds_total),
    ("nonpositive_duration", rules.nonpositive_duration),
    ("negative_output", rules.negative_output),
)


def _log_stats_sections(log: DataFrame) -> DataFrame:
    """Null cells per column and the logic counts of the log, in one pass."""
    stats = log.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in log.columns],
        *[F.count_if(pred()).alias(f"_logic_{f}") for f, pred in LOGIC_FINDINGS],
    )
    total_nulls = sum((F.col(f"_null_{c}") for c in log.columns[1:]), F.col(f"_null_{log.columns[0]}"))
    entries = [
        F.struct(
            F.lit("nulls").alias("section"), F.lit(c).alias("column_name"), F.lit("null_cells").alias("finding"),
            F.col(f"_null_{c}").alias("n"), (F.col(f"_null_{c}") > 0).alias("keep"),
        )
        for c in log.columns
    ]
    entries.append(
        F.struct(
            F.lit("nulls").alias("section"), F.lit(None).cast("string").alias("column_name"),
            F.lit("no_nulls").alias("finding"), F.lit(0).cast("bigint").alias("n"), (total_nulls == 0).alias("keep"),
        )
    )
    entries += [
        F.struct(
            F.lit("logic").alias("section"), F.lit(None).cast("string").alias("column_name"),
            F.lit(f).alias("finding"), F.col(f"_logic_{f}").alias("n"), F.lit(True).alias("keep"),
        )
        for f, _ in LOGIC_FINDINGS
    ]
    rows = stats.select(F.inline(F.array(*entries))).where("keep")
    return rows.select(
        "section",
        F.lit("state_log").alias("table_name"),
        "column_name",
        "finding",
        F.lit(None).cast("string").alias("value"),
        F.col("n").cast("bigint").alias("count"),
    )


def _orphan_sections(log: DataFrame, machines: DataFrame | None, products: DataFrame | None) -> list[DataFrame]:
    """Orphan machine and product keys from one grouping-sets pass over the log."""
    keys = log.select(norm_key("machine").alias("m"), norm_key("product").alias("p")).groupingSets(
        [["m"], ["p"]], "m", "p"
    ).agg(F.grouping_id().alias("_gid"))
    out = []
    for dim, col, key, gid, name in (
        (machines, "machine_name", "m", 1, "machine"),
        (products, "product_name", "p", 2, "product"),
    ):
        if dim is None:
            continue
        k = keys.where(F.col("_gid") == gid).select(F.col(key).alias("_k"))
        d = dim.select(norm_key(col).alias("_d")).where(F.col("_d").isNotNull()).distinct()
        orphans = k.join(d, k["_k"] == d["_d"], "left_anti")
        out.append(_shape(orphans, "references", "state_log", F.lit(name), "orphan_key", F.col("_k"), None))
    return out


def _missing(spark, name: str) -> DataFrame:
    return _shape(spark.range(1), "nulls", name, None, "missing_table", None, None)


def data_quality_audit(tables: dict[str, DataFrame | None]) -> DataFrame:
    """Audit the star tables; a ``None`` entry is a missing table."""
    present = {n: df for n, df in tables.items() if df is not None}
    spark = next(iter(present.values())).sparkSession if present else SparkSession.active()
    parts: list[DataFrame] = []
    for name in ("state_log", "machines", "products", "target_speeds"):
        if name in tables and tables[name] is None:
            parts.append(_missing(spark, name))
        elif name == "state_log":
            parts.append(_log_stats_sections(present[name]))
        elif name in present:
            parts.append(_nulls_section(name, present[name]))

    log = present.get("state_log")
    machines = present.get("machines")
    products = present.get("products")
    if log is not None:
        parts.append(
            _shape(quality.duplicate_group_count(log), "duplicates", "state_log", None,
                   "duplicate_groups", None, F.col("duplicate_groups"))
        )
    if machines is not None:
        parts.append(
            _shape(quality.duplicate_machine_keys(machines), "duplicates", "machines", F.lit("machine_name"),
                   "repeated_key", F.col("key"), F.col("occurrences"))
        )
    if products is not None:
        parts.append(
            _shape(quality.duplicate_product_keys(products), "duplicates", "products", F.lit("product_name"),
                   "repeated_key", F.col("key"), F.col("occurrences"))
        )
    pad_cols = tuple((t, c) for t, c in quality.PADDED_COLUMNS if t in present)
    if pad_cols:
        pv = quality.padded_values(present, pad_cols)
        parts.append(_shape(pv, "padding", F.col("table_name"), F.col("column_name"), "padded_value", F.col("value"), None))
    if log is not None:
        parts += _orphan_sections(log, machines, products)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- oracle SQL ----------------------------------------------------------------


def _nulls_sql(t: str) -> str:
    cols = [f.name for f in _SCHEMAS[t].fields]
    per_col = " UNION ALL ".join(
        f"SELECT '{c}' AS c, count(*) FILTER (WHERE {c} IS NULL) AS n FROM {t}" for c in cols
    )
    return f"""
SELECT 'nulls' AS section, '{t}' AS table_name, c AS column_name, 'null_cells' AS finding,
       NULL::VARCHAR AS value, n::BIGINT AS count FROM ({per_col}) WHERE n > 0
UNION ALL
SELECT 'nulls', '{t}', NULL, 'no_nulls', NULL, 0 FROM (SELECT sum(n) AS s FROM ({per_col})) WHERE s = 0"""


_LOGIC_SQL = " UNION ALL ".join(
    f"SELECT 'logic', 'state_log', NULL, '{f}', NULL, count(*) FILTER (WHERE {cond})::BIGINT FROM state_log"
    for f, cond in (
        ("end_before_start", "end_date_time < start_date_time"),
        ("good_exceeds_total", "good_made_biscuits > total_biscuits_made"),
        ("nonpositive_duration", "duration <= 0"),
        ("negative_output", "total_biscuits_made < 0 OR good_made_biscuits < 0"),
    )
)

DATA_QUALITY_AUDIT_SQL = " UNION ALL ".join(
    [_nulls_sql(t) for t in _STAR]
    + [
        f"SELECT 'duplicates', 'state_log', NULL, 'duplicate_groups', NULL, duplicate_groups FROM ({_DGC})",
        f"SELECT 'duplicates', 'machines', 'machine_name', 'repeated_key', key, occurrences FROM ({_DMK})",
        f"SELECT 'duplicates', 'products', 'product_name', 'repeated_key', key, occurrences FROM ({_DPK})",
        _LOGIC_SQL,
        f"SELECT 'padding', table_name, column_name, 'padded_value', value, NULL FROM ({_PV})",
        f"SELECT 'references', 'state_log', 'machine', 'orphan_key', machine, NULL FROM ({_OM})",
        f"SELECT 'references', 'state_log', 'product', 'orphan_key', product, NULL FROM ({_OP})",
    ]
)

#: The audit of the tables that all landed extracts fill.
LANDED_AUDIT_SQL = "WITH " + ", ".join(
    f"{t} AS MATERIALIZED (SELECT * EXCLUDE (file_name, line_no) FROM ({loaded_rows_sql(t)}))" for t in _STAR
) + DATA_QUALITY_AUDIT_SQL
