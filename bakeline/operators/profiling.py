"""Profiling operators: extent, null counts, column profile, time and quality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bakeline.functions.grouping import labelled_aggregate, log_labels
from bakeline.functions.sql import log_labelled, nk as _nk, tr as _tr
from bakeline.sources.tables import SCHEMAS as _SCHEMAS, STAR_TABLES as _STAR


def observation_span(log: DataFrame) -> DataFrame:
    """Rows, earliest start, latest end, and calendar days between them.

    The day count is the difference of the two calendar dates, so 23:59 to
    00:01 the next day is one day.
    """
    return log.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min("start_date_time").alias("first_start"),
        F.max("end_date_time").alias("last_end"),
    ).withColumn(
        "days_observed", F.datediff(F.to_date("last_end"), F.to_date("first_start"))
    )


def null_counts(log: DataFrame) -> DataFrame:
    """One row with the null count of every column, named ``null_<column>``."""
    return log.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(f"null_{c}") for c in log.columns])


def table_null_profile(name: str, df: DataFrame) -> DataFrame:
    """Null cells per column of one table, in one pass over it."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).cast("bigint").alias(c) for c in df.columns])
    rows = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in df.columns]
    )
    return counts.select(F.inline(rows)).select(
        F.lit(name).alias("table_name"),
        "column_name",
        "null_count",
        F.when(F.col("null_count") > 0, "HAS_NULLS").otherwise("OK").alias("status"),
    )


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null cells of every column of every table, with a status per column."""
    parts = [table_null_profile(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_column_profile(name: str, df: DataFrame) -> DataFrame:
    """Position, type and longest text value of each column of one table."""
    lengths = {
        f.name: F.max(F.char_length(F.col(f.name))).cast("bigint")
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType)
    }
    aggs = [e.alias(f"_len_{c}") for c, e in lengths.items()] or [F.count(F.lit(1)).alias("_rows")]
    stats = df.agg(*aggs)
    rows = []
    for i, f in enumerate(df.schema.fields, start=1):
        max_len: Column = F.col(f"_len_{f.name}") if f.name in lengths else F.lit(None).cast("bigint")
        rows.append(
            F.struct(
                F.lit(name).alias("table_name"),
                F.lit(i).alias("ordinal"),
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                max_len.alias("max_length"),
            )
        )
    return stats.select(F.inline(F.array(*rows)))


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profile of several tables, one row per column."""
    parts = [table_column_profile(n, df) for n, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dec(c: str) -> Column:
    # Durations carry two decimals; summing them as decimals keeps the sum
    # exact, so rounding acts on the true decimal value.
    return F.col(c).cast("decimal(38,10)")


def machine_time(log: DataFrame) -> DataFrame:
    """Rows, minutes and hours logged per machine over every state.

    Minutes and hours are rounded to two decimals, half away from zero, from
    the exact decimal sum of the durations.
    """
    out = labelled_aggregate(
        log,
        {"machine": "machine"},
        [
            ("record_count", F.count(F.lit(1)), "sum"),
            ("_minutes", F.sum(_dec("duration")), "sum"),
        ],
    )
    return out.select(
        "machine",
        "record_count",
        F.round(F.col("_minutes"), 2).cast("double").alias("total_minutes"),
        F.round(F.col("_minutes") / 60, 2).cast("double").alias("total_hours"),
    )


def _quality_columns(total: Column, good: Column) -> list[Column]:
    return [
        total.alias("total_output"),
        good.alias("good_output"),
        (total - good).alias("scrap_output"),
        F.round(
            F.when(total != 0, good.cast("double") * 100.0 / total.cast("double")), 2
        ).alias("quality_pct"),
    ]


def product_quality(log: DataFrame) -> DataFrame:
    """Units made, good and scrapped, and the quality rate in percent, per product."""
    out = labelled_aggregate(
        log,
        {"product": "product"},
        [
            ("t", F.sum("total_biscuits_made"), "sum"),
            ("g", F.sum("good_made_biscuits"), "sum"),
        ],
    )
    return out.select("product", *_quality_columns(F.col("t"), F.col("g")))


@log_labels("product")
def monthly_product_quality(log: DataFrame) -> DataFrame:
    """Quality rate per product and calendar month of the start time."""
    out = labelled_aggregate(
        log,
        {"product": "product"},
        [
            ("t", F.sum("total_biscuits_made"), "sum"),
            ("g", F.sum("good_made_biscuits"), "sum"),
        ],
        by={"month": F.trunc(F.to_date("start_date_time"), "month")},
    )
    return out.select("product", "month", *_quality_columns(F.col("t"), F.col("g")))


def load_preview(log: DataFrame, n: int = 3) -> DataFrame:
    """A quick look at ``n`` stored rows; which rows is open."""
    return log.limit(n)


# --- oracle SQL ------------------------------------------------------------


OBSERVATION_SPAN_SQL = """
SELECT count(*)::BIGINT AS row_count, min(start_date_time) AS first_start, max(end_date_time) AS last_end,
       (max(end_date_time)::DATE - min(start_date_time)::DATE)::INTEGER AS days_observed
FROM state_log
"""
NULL_COUNTS_SQL = "SELECT " + ", ".join(
    f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_{f.name}" for f in _SCHEMAS["state_log"].fields
) + " FROM state_log"
NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, "
    f"count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS null_count, "
    f"CASE WHEN count(*) FILTER (WHERE {f.name} IS NULL) > 0 THEN 'HAS_NULLS' ELSE 'OK' END AS status FROM {t}"
    for t in _STAR
    for f in _SCHEMAS[t].fields
)
COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i}::INTEGER AS ordinal, '{f.name}' AS column_name, "
    f"'{f.dataType.simpleString()}' AS data_type, "
    + (f"max(length({f.name}))::BIGINT" if f.dataType.simpleString() == "string" else "max(NULL::BIGINT)")
    + f" AS max_length FROM {t}"
    for t in _STAR
    for i, f in enumerate(_SCHEMAS[t].fields, start=1)
)
MACHINE_TIME_SQL = f"""
SELECT min({_tr('machine')}) AS machine, count(*)::BIGINT AS record_count,
       round(sum(duration::DECIMAL(38,10)), 2)::DOUBLE AS total_minutes,
       round((sum(duration::DECIMAL(38,10)) / 60)::DECIMAL(38,10), 2)::DOUBLE AS total_hours
FROM state_log GROUP BY {_nk('machine')}
"""
_QUALITY_COLS_SQL = """
       sum(total_biscuits_made)::BIGINT AS total_output,
       sum(good_made_biscuits)::BIGINT AS good_output,
       (sum(total_biscuits_made) - sum(good_made_biscuits))::BIGINT AS scrap_output,
       round((100.0 * sum(good_made_biscuits)::DOUBLE / nullif(sum(total_biscuits_made), 0)::DOUBLE)::DECIMAL(38,10), 2)::DOUBLE
           AS quality_pct
"""
PRODUCT_QUALITY_SQL = f"""
SELECT min({_tr('product')}) AS product, {_QUALITY_COLS_SQL}
FROM state_log GROUP BY {_nk('product')}
"""
MONTHLY_PRODUCT_QUALITY_SQL = log_labelled(f"""
SELECT min({_tr('product')}) AS product, date_trunc('month', start_date_time)::DATE AS month, {_QUALITY_COLS_SQL}
FROM state_log GROUP BY {_nk('product')}, date_trunc('month', start_date_time)::DATE
""", "product")
