"""Upserting dimensions from landed extract files.

A dimension row is keyed by its normalised name(s). Rows of the stored table
whose key occurs in no loaded file stay unchanged (source ``table``); for
every key found in loaded files, the row of the greatest file name, then the
greatest line number, replaces it (source: that file name). Null keys are
keys like any other. Merging a result again with the same files changes
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import nk as _nk
from bakeline.sources.extracts import loaded_rows_sql


def _upsert(table: DataFrame, file_rows: DataFrame, keys: list[Column], cols: list[str]) -> DataFrame:
    key_names = [f"_k{i}" for i in range(len(keys))]
    t = table.select(*cols, *[k.alias(n) for k, n in zip(keys, key_names)])
    f = file_rows.select("file_name", "line_no", *cols, *[k.alias(n) for k, n in zip(keys, key_names)])
    # Newest file row per key; an aggregate combines map-side, so a key
    # restated in very many files never gathers in one task.
    order = F.struct(F.col("file_name"), F.col("line_no"))
    newest = (
        f.groupBy(*key_names)
        .agg(F.max_by(F.struct(*cols, F.col("file_name")), order).alias("_row"))
        .select(*key_names, *[F.col(f"_row.{c}").alias(c) for c in cols], F.col("_row.file_name").alias("file_name"))
    )
    fk = newest.select(*[F.col(n).alias(f"_f{n}") for n in key_names])
    cond = None
    for n in key_names:
        c = t[n].eqNullSafe(fk[f"_f{n}"])
        cond = c if cond is None else cond & c
    kept = t.join(fk, cond, "left_anti").select(*cols, F.lit("table").alias("source"))
    return kept.unionByName(newest.select(*cols, F.col("file_name").alias("source")))


def merge_machine_extracts(machines: DataFrame, machine_rows: DataFrame) -> DataFrame:
    """Machine dimension upserted with rows of loaded machine files."""
    return _upsert(
        machines.select("machine_name", "machine_type"),
        machine_rows,
        [norm_key("machine_name")],
        ["machine_name", "machine_type"],
    )


def merge_target_extracts(targets: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Target speeds upserted with rows of loaded target files."""
    return _upsert(
        targets.select("machine", "product", "target_biscuits_per_hour"),
        target_rows,
        [norm_key("machine"), norm_key("product")],
        ["machine", "product", "target_biscuits_per_hour"],
    )


# --- oracle SQL (file rows come from the loaded-file rows of the extracts) ---


def upsert_sql(table: str, file_rows_sql: str, keys: list[str], cols: list[str]) -> str:
    """SQL of the upsert: ``file_rows_sql`` yields file_name, line_no and ``cols``."""
    kt = ", ".join(f"{_nk(k)} AS _k{i}" for i, k in enumerate(keys))
    same = " AND ".join(f"n._k{i} IS NOT DISTINCT FROM t._k{i}" for i in range(len(keys)))
    part = ", ".join(f"_k{i}" for i in range(len(keys)))
    col_list = ", ".join(cols)
    return f"""
WITH fr AS (SELECT file_name, line_no, {col_list}, {kt} FROM ({file_rows_sql})),
n AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY file_name DESC, line_no DESC) AS r
                     FROM fr) WHERE r = 1),
t AS (SELECT {col_list}, {kt} FROM {table})
SELECT {col_list}, 'table' AS source FROM t WHERE NOT EXISTS (SELECT 1 FROM n WHERE {same})
UNION ALL
SELECT {col_list}, file_name AS source FROM n
"""


def _merge_sqls():
    machines = upsert_sql(
        "machines", loaded_rows_sql("machines"), ["machine_name"], ["machine_name", "machine_type"]
    )
    targets = upsert_sql(
        "target_speeds",
        loaded_rows_sql("target_speeds"),
        ["machine", "product"],
        ["machine", "product", "target_biscuits_per_hour"],
    )
    return machines, targets


MERGE_MACHINE_EXTRACTS_SQL, MERGE_TARGET_EXTRACTS_SQL = _merge_sqls()
