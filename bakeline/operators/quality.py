"""Data-quality operators: duplicates, padded names and orphan keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bakeline.functions.keys import is_padded, norm_key, pad_key
from bakeline.sources.tables import LOG_COLUMNS
from bakeline.functions.sql import nk as _nk, padded as _padded, pk as _pk


def _pad_normalised(df: DataFrame, cols=LOG_COLUMNS) -> list[Column]:
    """Columns with strings lower-cased and stripped of trailing spaces."""
    out = []
    for c in cols:
        if isinstance(df.schema[c].dataType, T.StringType):
            out.append(pad_key(c).alias(c))
        else:
            out.append(F.col(c))
    return out


def _together(log: DataFrame) -> DataFrame:
    """The log with possible copies in one partition. Nearly all rows differ, so
    counting copies before they move would hold all rows of a task for nothing."""
    return log.repartition("machine", "start_date_time", "end_date_time", "product")


def duplicate_groups(log: DataFrame) -> DataFrame:
    """Groups of rows equal on all columns after normalisation, with sizes.

    This is the one shuffle the size of the log that the audit needs; every
    duplicate measure below is derived from its result.
    """
    return _together(log.select(*_pad_normalised(log))).groupBy(*LOG_COLUMNS).agg(
        F.count(F.lit(1)).alias("occurrences")
    )


def duplicate_rows(log: DataFrame) -> DataFrame:
    """Groups of two or more complete duplicates with their occurrence count.

    Strings compare lower-cased without trailing spaces; nulls equal nulls.
    """
    return duplicate_groups(log).where(F.col("occurrences") > 1)


def duplicate_group_count(log: DataFrame) -> DataFrame:
    """Number of duplicate groups; a row stored three times is one group."""
    return duplicate_rows(log).agg(F.count(F.lit(1)).alias("duplicate_groups"))


def duplicate_surplus(log: DataFrame) -> DataFrame:
    """Copies beyond the first, summed over duplicate groups; 0 when none."""
    return duplicate_rows(log).agg(
        F.coalesce(F.sum(F.col("occurrences") - 1), F.lit(0)).cast("bigint").alias("surplus_rows")
    )


def duplicate_keys(dim: DataFrame, key: str) -> DataFrame:
    """Key values held by two or more dimension rows.

    Keys are lower-cased with trailing spaces removed. Null keys form one
    group, listed only when repeated. An empty result means the column
    qualifies as a primary key.
    """
    return (
        dim.groupBy(pad_key(key).alias("key"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def duplicate_machine_keys(machines: DataFrame) -> DataFrame:
    """Machine names held by several dimension rows."""
    return duplicate_keys(machines, "machine_name")


def duplicate_product_keys(products: DataFrame) -> DataFrame:
    """Product names held by several dimension rows."""
    return duplicate_keys(products, "product_name")


def duplicate_target_keys(targets: DataFrame) -> DataFrame:
    """Machine-product pairs with more than one target speed row."""
    return (
        targets.groupBy(norm_key("machine").alias("machine"), norm_key("product").alias("product"))
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct("target_biscuits_per_hour").alias("distinct_speeds"),
        )
        .where(F.col("occurrences") > 1)
    )


def dedup_log(log: DataFrame) -> DataFrame:
    """One row per distinct combination of the stored values, compared exactly."""
    return _together(log).dropDuplicates()


def spelling_variants(products: DataFrame) -> DataFrame:
    """Product names written in several spellings differing in case or spaces.

    The product dimension is small and fixed in size, so listing every
    spelling of a group is bounded.
    """
    named = products.where(F.col("product_name").isNotNull())
    return (
        named.groupBy(norm_key("product_name").alias("normalized"))
        .agg(
            F.count_distinct("product_name").alias("variant_count"),
            F.array_join(F.array_sort(F.collect_list("product_name")), ", ").alias("variants"),
        )
        .where(F.col("variant_count") >= 2)
    )


# Padded name columns checked across the log and the two name dimensions.
PADDED_COLUMNS = (
    ("state_log", "machine"),
    ("state_log", "product"),
    ("machines", "machine_name"),
    ("products", "product_name"),
)


def padded_values(tables: dict[str, DataFrame], columns=PADDED_COLUMNS) -> DataFrame:
    """Distinct values beginning or ending with a space, per table and column."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        df = tables[table]
        long = df.select(
            F.inline(
                F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])
            )
        )
        parts.append(
            long.where(is_padded(F.col("value")))
            .select(F.lit(table).alias("table_name"), "column_name", "value")
            .distinct()
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def padded_pairs(log: DataFrame) -> DataFrame:
    """Distinct machine-product pairs where either name is padded."""
    m, p = F.col("machine"), F.col("product")

    def status(c: Column) -> Column:
        return F.when(F.coalesce(is_padded(c), F.lit(False)), "padded").otherwise("normal")

    return (
        log.where(is_padded(m) | is_padded(p))
        .select("machine", "product")
        .distinct()
        .select(
            "machine",
            status(m).alias("machine_status"),
            "product",
            status(p).alias("product_status"),
        )
    )


def padded_cell_counts(tables: dict[str, DataFrame], columns=PADDED_COLUMNS) -> DataFrame:
    """One row per table: padded cells of its checked columns."""
    parts = []
    for table in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == table]
        cnt = sum((F.count_if(is_padded(F.col(c))) for c in cols[1:]), F.count_if(is_padded(F.col(cols[0]))))
        parts.append(tables[table].agg(cnt.cast("bigint").alias("padded_cells")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def padded_cell_count(tables: dict[str, DataFrame], columns=PADDED_COLUMNS) -> DataFrame:
    """Padded cells (not values, not rows) across the checked columns."""
    return padded_cell_counts(tables, columns).agg(
        F.sum("padded_cells").cast("bigint").alias("padded_cells")
    )


def _dim_keys(dim: DataFrame, col: str, key_fn) -> DataFrame:
    return dim.select(key_fn(col).alias("_dim_key")).where(F.col("_dim_key").isNotNull()).distinct()


def orphan_keys(log: DataFrame, log_col: str, dim: DataFrame, dim_col: str, out: str) -> DataFrame:
    """Distinct normalised log keys absent from the dimension, with row counts.

    The log is first reduced to one row per key, so the anti-join only sees
    distinct keys. A null key matches nothing and is reported.
    """
    keys = log.groupBy(norm_key(log_col).alias(out)).agg(F.count(F.lit(1)).alias("log_rows"))
    dim_keys = _dim_keys(dim, dim_col, norm_key)
    return keys.join(dim_keys, keys[out] == dim_keys["_dim_key"], "left_anti")


def orphan_machines(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Normalised log machine names absent from the machine dimension."""
    return orphan_keys(log, "machine", machines, "machine_name", "machine")


def orphan_products(log: DataFrame, products: DataFrame) -> DataFrame:
    """Normalised log product names absent from the product dimension."""
    return orphan_keys(log, "product", products, "product_name", "product")


def orphan_rows(log: DataFrame, log_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Log rows whose key, compared without trailing spaces or case, is absent.

    Leading spaces count, so ``' M1'`` is an orphan even when ``'M1 '`` is
    listed. Null keys count as orphans.
    """
    keys = log.groupBy(pad_key(log_col).alias("_log_key")).agg(F.count(F.lit(1)).alias("n"))
    dim_keys = _dim_keys(dim, dim_col, pad_key)
    return (
        keys.join(dim_keys, keys["_log_key"] == dim_keys["_dim_key"], "left_anti")
        .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("orphan_rows"))
    )


def orphan_machine_rows(log: DataFrame, machines: DataFrame) -> DataFrame:
    """Count of log rows whose machine has no dimension row."""
    return orphan_rows(log, "machine", machines, "machine_name")


def orphan_product_rows(log: DataFrame, products: DataFrame) -> DataFrame:
    """Count of log rows whose product has no dimension row."""
    return orphan_rows(log, "product", products, "product_name")


# --- oracle SQL ------------------------------------------------------------


_DUP_GROUPS_SQL = f"""
SELECT {_pk('machine')} AS machine, start_date_time, end_date_time, duration,
       total_biscuits_made, good_made_biscuits, {_pk('oee_category')} AS oee_category,
       {_pk('product')} AS product, count(*)::BIGINT AS occurrences
FROM state_log
GROUP BY ALL
HAVING count(*) > 1
"""
DUPLICATE_ROWS_SQL = _DUP_GROUPS_SQL
DUPLICATE_GROUP_COUNT_SQL = f"SELECT count(*)::BIGINT AS duplicate_groups FROM ({_DUP_GROUPS_SQL})"
DUPLICATE_SURPLUS_SQL = (
    f"SELECT coalesce(sum(occurrences - 1), 0)::BIGINT AS surplus_rows FROM ({_DUP_GROUPS_SQL})"
)
DUPLICATE_MACHINE_KEYS_SQL = f"""
SELECT {_pk('machine_name')} AS key, count(*)::BIGINT AS occurrences
FROM machines GROUP BY 1 HAVING count(*) > 1
"""
DUPLICATE_PRODUCT_KEYS_SQL = f"""
SELECT {_pk('product_name')} AS key, count(*)::BIGINT AS occurrences
FROM products GROUP BY 1 HAVING count(*) > 1
"""
DUPLICATE_TARGET_KEYS_SQL = f"""
SELECT {_nk('machine')} AS machine, {_nk('product')} AS product, count(*)::BIGINT AS occurrences,
       count(DISTINCT target_biscuits_per_hour)::BIGINT AS distinct_speeds
FROM target_speeds GROUP BY 1, 2 HAVING count(*) > 1
"""
DEDUP_LOG_SQL = "SELECT DISTINCT * FROM state_log"
SPELLING_VARIANTS_SQL = f"""
SELECT {_nk('product_name')} AS normalized,
       count(DISTINCT product_name)::BIGINT AS variant_count,
       array_to_string(list_sort(list(product_name)), ', ') AS variants
FROM products WHERE product_name IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT product_name) >= 2
"""
PADDED_VALUES_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {t} WHERE {_padded(c)}"
    for t, c in PADDED_COLUMNS
)
PADDED_PAIRS_SQL = f"""
SELECT DISTINCT machine,
       CASE WHEN {_padded('machine')} THEN 'padded' ELSE 'normal' END AS machine_status,
       product,
       CASE WHEN {_padded('product')} THEN 'padded' ELSE 'normal' END AS product_status
FROM state_log WHERE {_padded('machine')} OR {_padded('product')}
"""
PADDED_CELL_COUNT_SQL = "SELECT (" + " + ".join(
    f"(SELECT count(*) FROM {t} WHERE {_padded(c)})" for t, c in PADDED_COLUMNS
) + ")::BIGINT AS padded_cells"


def _orphan_keys_sql(log_col: str, dim: str, dim_col: str, out: str) -> str:
    return f"""
SELECT {_nk(log_col)} AS {out}, count(*)::BIGINT AS log_rows
FROM state_log f
WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE {_nk('d.' + dim_col)} = {_nk('f.' + log_col)})
GROUP BY 1
"""


def _orphan_rows_sql(log_col: str, dim: str, dim_col: str) -> str:
    return f"""
SELECT count(*)::BIGINT AS orphan_rows FROM state_log f
WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE {_pk('d.' + dim_col)} = {_pk('f.' + log_col)})
"""


ORPHAN_MACHINES_SQL = _orphan_keys_sql("machine", "machines", "machine_name", "machine")
ORPHAN_PRODUCTS_SQL = _orphan_keys_sql("product", "products", "product_name", "product")
ORPHAN_MACHINE_ROWS_SQL = _orphan_rows_sql("machine", "machines", "machine_name")
ORPHAN_PRODUCT_ROWS_SQL = _orphan_rows_sql("product", "products", "product_name")
