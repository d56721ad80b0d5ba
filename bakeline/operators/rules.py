"""Row rules over the state log.

Each rule is a single ``Column`` predicate, used to list offending rows
(``df.where``) or to count them (``F.count_if``) inside one fused aggregate.
A comparison involving null breaks no rule: the predicate is null and the row
is neither listed nor counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakeline.sources.tables import LOG_COLUMNS


def any_null(cols=LOG_COLUMNS) -> Column:
    """At least one of ``cols`` is null."""
    pred = F.lit(False)
    for c in cols:
        pred = pred | F.col(c).isNull()
    return pred


def end_before_start() -> Column:
    """Ends before it starts."""
    return F.col("end_date_time") < F.col("start_date_time")


def invalid_time() -> Column:
    """Ends before it starts, or has a negative duration (zero passes)."""
    return end_before_start() | (F.col("duration") < 0)


def nonpositive_duration() -> Column:
    """Duration of zero or less."""
    return F.col("duration") <= 0


def good_exceeds_total() -> Column:
    """More good units than units made."""
    return F.col("good_made_biscuits") > F.col("total_biscuits_made")


def negative_output() -> Column:
    """A negative total or good count."""
    return (F.col("total_biscuits_made") < 0) | (F.col("good_made_biscuits") < 0)


def elapsed_minutes() -> Column:
    """Minutes from start to end, negative when reversed."""
    return F.timestamp_diff("SECOND", F.col("start_date_time"), F.col("end_date_time")) / 60.0


def duration_mismatch(tolerance_min: float = 1.0) -> Column:
    """Recorded duration and the elapsed time differ by more than the tolerance."""
    return F.abs(F.col("duration") - elapsed_minutes()) > tolerance_min


def incomplete_rows(log: DataFrame) -> DataFrame:
    """Log rows with at least one null column."""
    return log.where(any_null())


def reversed_intervals(log: DataFrame) -> DataFrame:
    """Log rows that end before they start; equal times pass."""
    return log.where(end_before_start())


def invalid_time_rows(log: DataFrame) -> DataFrame:
    """Log rows ending before starting or with a negative duration."""
    return log.where(invalid_time())


def nonpositive_durations(log: DataFrame) -> DataFrame:
    """Log rows whose duration is zero or negative."""
    return log.where(nonpositive_duration())


def good_exceeds_total_rows(log: DataFrame) -> DataFrame:
    """Log rows with more good units than units made."""
    return log.where(good_exceeds_total())


def negative_output_rows(log: DataFrame) -> DataFrame:
    """Log rows with a negative total or good count."""
    return log.where(negative_output())


def duration_mismatch_rows(log: DataFrame, tolerance_min: float = 1.0) -> DataFrame:
    """Rows whose recorded duration disagrees with their times.

    Times hold whole minutes, so a difference of more than a minute between
    ``duration`` and the elapsed time is a recording error.
    """
    return (
        log.where(
            F.col("start_date_time").isNotNull()
            & F.col("end_date_time").isNotNull()
            & F.col("duration").isNotNull()
            & duration_mismatch(tolerance_min)
        )
        .withColumn("elapsed_min", elapsed_minutes())
    )


def product_pack_consistency(products: DataFrame) -> DataFrame:
    """Products whose pallet arithmetic fails or is incomplete.

    ``biscuits_per_pallet`` holds cases per pallet despite its name, so
    biscuits per pallet must equal biscuits per case times cases per pallet.
    """
    a, case, pallet = (
        F.col("bsicuits_per_pallet"),
        F.col("biscuits_per_case"),
        F.col("biscuits_per_pallet"),
    )
    issue = (
        F.when(a.isNull() | case.isNull() | pallet.isNull(), F.lit("incomplete"))
        .when(F.coalesce(a != F.try_multiply(case, pallet), F.lit(True)), F.lit("mismatch"))
    )
    return (
        products.select(
            "product_name", "bsicuits_per_pallet", "biscuits_per_case", "biscuits_per_pallet",
            issue.alias("issue"),
        )
        .where(F.col("issue").isNotNull())
    )


# Oracle SQL for the row listings.
_ANY_NULL_SQL = " OR ".join(f"{c} IS NULL" for c in LOG_COLUMNS)
INCOMPLETE_ROWS_SQL = f"SELECT * FROM state_log WHERE {_ANY_NULL_SQL}"
REVERSED_INTERVALS_SQL = "SELECT * FROM state_log WHERE end_date_time < start_date_time"
INVALID_TIME_ROWS_SQL = "SELECT * FROM state_log WHERE end_date_time < start_date_time OR duration < 0"
NONPOSITIVE_DURATIONS_SQL = "SELECT * FROM state_log WHERE duration <= 0"
GOOD_EXCEEDS_TOTAL_SQL = "SELECT * FROM state_log WHERE good_made_biscuits > total_biscuits_made"
NEGATIVE_OUTPUT_SQL = "SELECT * FROM state_log WHERE total_biscuits_made < 0 OR good_made_biscuits < 0"
DURATION_MISMATCH_ROWS_SQL = """
SELECT *, date_diff('second', start_date_time, end_date_time) / 60.0 AS elapsed_min
FROM state_log
WHERE start_date_time IS NOT NULL AND end_date_time IS NOT NULL AND duration IS NOT NULL
  AND abs(duration - date_diff('second', start_date_time, end_date_time) / 60.0) > 1
"""
PRODUCT_PACK_CONSISTENCY_SQL = """
SELECT product_name, bsicuits_per_pallet, biscuits_per_case, biscuits_per_pallet,
       CASE WHEN bsicuits_per_pallet IS NULL OR biscuits_per_case IS NULL OR biscuits_per_pallet IS NULL
            THEN 'incomplete' ELSE 'mismatch' END AS issue
FROM products
WHERE bsicuits_per_pallet IS NULL OR biscuits_per_case IS NULL OR biscuits_per_pallet IS NULL
   OR bsicuits_per_pallet <> biscuits_per_case * biscuits_per_pallet
"""
