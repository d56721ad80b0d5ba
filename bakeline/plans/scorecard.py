"""The seven-check data-quality scorecard.

One row per check, present even when the count is zero; status is ``OK`` at
zero and ``ERROR`` otherwise. The row rules share one aggregate over the log,
so the log is scanned at most four times: the fused row rules and padded
cells, the duplicate grouping, and the two key reductions for the
referential checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import is_padded
from bakeline.operators import quality, rules
from bakeline.operators.quality import DUPLICATE_SURPLUS_SQL as _SURPLUS
from bakeline.operators.quality import ORPHAN_MACHINE_ROWS_SQL as _OM, ORPHAN_PRODUCT_ROWS_SQL as _OP
from bakeline.operators.quality import PADDED_CELL_COUNT_SQL as _PAD
from bakeline.sources.tables import LOG_COLUMNS as _COLS

# Check names and descriptions, in report order.
CHECKS = (
    ("Fact_OEE - Null Values", "Log rows with a null in any column"),
    ("Fact_OEE - Duplicate Rows", "Surplus copies of complete duplicate log rows"),
    ("Fact_OEE - Invalid Duration", "Log rows with a duration of zero or less"),
    ("Fact_OEE - Logical Error (Good > Total)", "Log rows with more good units than units made"),
    ("Database - Trailing/Leading Spaces", "Padded machine and product name cells in the log and dimensions"),
    ("Referential Integrity - Machine", "Log rows whose machine matches no machine in the dimension"),
    ("Referential Integrity - Product", "Log rows whose product matches no product in the dimension"),
)


def _counts(df: DataFrame, pairs: list[tuple[int, str]]) -> DataFrame:
    """Rows ``(_check, n)`` from one aggregate row, one per (check index, column)."""
    arr = F.array(*[F.struct(F.lit(i).alias("_check"), F.col(c).cast("bigint").alias("n")) for i, c in pairs])
    return df.select(F.inline(arr))


def quality_scorecard(log: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Seven pass/fail checks over the log and the name dimensions.

    Log scans: one fused aggregate for the row rules and padded cells, one
    duplicate grouping, and one key reduction per referential check. Each
    check contributes count rows by index; a final aggregate over at most a
    dozen rows assembles the seven checks, present even at zero.
    """
    fused = log.agg(
        F.count_if(rules.any_null()).alias("nulls"),
        F.count_if(rules.nonpositive_duration()).alias("bad_duration"),
        F.count_if(rules.good_exceeds_total()).alias("good_gt_total"),
        (F.count_if(is_padded(F.col("machine"))) + F.count_if(is_padded(F.col("product")))).alias("padded"),
    )
    parts = [
        _counts(fused, [(0, "nulls"), (2, "bad_duration"), (3, "good_gt_total"), (4, "padded")]),
        _counts(machines.agg(F.count_if(is_padded(F.col("machine_name"))).alias("n")), [(4, "n")]),
        _counts(products.agg(F.count_if(is_padded(F.col("product_name"))).alias("n")), [(4, "n")]),
        _counts(quality.duplicate_surplus(log), [(1, "surplus_rows")]),
        _counts(quality.orphan_machine_rows(log, machines), [(5, "orphan_rows")]),
        _counts(quality.orphan_product_rows(log, products), [(6, "orphan_rows")]),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    per_check = rows.groupBy("_check").agg(F.sum("n").alias("n"))
    names = F.array(*[F.lit(n) for n, _ in CHECKS])
    descs = F.array(*[F.lit(d) for _, d in CHECKS])
    idx = F.col("_check") + 1
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return per_check.select(
        F.element_at(names, idx).alias("check_name"),
        F.element_at(descs, idx).alias("description"),
        n.alias("error_count"),
        F.when(n == 0, "OK").otherwise("ERROR").alias("status"),
    )


# --- oracle SQL ------------------------------------------------------------


_COUNTS_SQL = (
    f"(SELECT count(*) FROM state_log WHERE {' OR '.join(c + ' IS NULL' for c in _COLS)})",
    f"(SELECT surplus_rows FROM ({_SURPLUS}))",
    "(SELECT count(*) FROM state_log WHERE duration <= 0)",
    "(SELECT count(*) FROM state_log WHERE good_made_biscuits > total_biscuits_made)",
    f"(SELECT padded_cells FROM ({_PAD}))",
    f"(SELECT orphan_rows FROM ({_OM}))",
    f"(SELECT orphan_rows FROM ({_OP}))",
)
QUALITY_SCORECARD_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS check_name, '{desc}' AS description, {cnt}::BIGINT AS error_count, "
    f"CASE WHEN {cnt} = 0 THEN 'OK' ELSE 'ERROR' END AS status"
    for (name, desc), cnt in zip(CHECKS, _COUNTS_SQL)
)
