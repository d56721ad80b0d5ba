"""Tagging every log row with the rules it breaks.

Used both in batch (``quarantine_log_rows``) and on the log stream, where the
dimension keys join the stream as a static side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key
from bakeline.functions.sql import DOWN as _DOWN, PLANNED as _PLANNED, sum_if as _sum_if
from bakeline.functions.states import is_downtime, is_planned, state_of, sum_if
from bakeline.operators import rules
from bakeline.sources.tables import LOG_COLUMNS
from bakeline.functions.sql import nk as _nk


def _keys(dim: DataFrame, col: str, alias: str) -> DataFrame:
    return dim.select(norm_key(col).alias(alias)).where(F.col(alias).isNotNull()).distinct()


def row_reasons(log: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """The log rows with ``reasons``: sorted names of the rules each breaks.

    Rules: ``null_value``, ``end_before_start``, ``nonpositive_duration``,
    ``good_exceeds_total``, ``negative_output``, ``orphan_machine`` and
    ``orphan_product`` (normalised name in no dimension row; a null name is an
    orphan). The dimension keys are distinct, so the joins never repeat a row.
    """
    mk = _keys(machines, "machine_name", "_dim_machine")
    pk = _keys(products, "product_name", "_dim_product")
    j = log.join(mk, norm_key(log["machine"]) == mk["_dim_machine"], "left")
    j = j.join(pk, norm_key(j["product"]) == pk["_dim_product"], "left")

    def flag(pred, name: str):
        return F.when(F.coalesce(pred, F.lit(False)), F.lit(name))

    tags = F.array(
        flag(rules.any_null(), "null_value"),
        flag(rules.end_before_start(), "end_before_start"),
        flag(rules.nonpositive_duration(), "nonpositive_duration"),
        flag(rules.good_exceeds_total(), "good_exceeds_total"),
        flag(rules.negative_output(), "negative_output"),
        flag(F.col("_dim_machine").isNull(), "orphan_machine"),
        flag(F.col("_dim_product").isNull(), "orphan_product"),
    )
    reasons = F.array_sort(F.filter(tags, lambda x: x.isNotNull()))
    return j.select(*LOG_COLUMNS, reasons.alias("reasons"))


def quarantine_log_rows(log: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Every log row with its reasons; an empty array marks a clean row."""
    return row_reasons(log, machines, products)


RULES = ("null_value", "end_before_start", "nonpositive_duration", "good_exceeds_total", "negative_output", "orphan_machine", "orphan_product")
MEASURES = ("planned_min", "downtime_min", "run_min", "total_output", "good_output")


def kpi_error_impact(log: DataFrame, machines: DataFrame, products: DataFrame) -> DataFrame:
    """Each headline measure with and without the rows that break a rule.

    One pass sums the measures per combination of broken rules, of which there
    are few; every figure is a sum of these. Rule ``any`` is broken by a row
    that breaks at least one."""
    state, minutes = state_of("oee_category"), F.col("duration")
    sums = row_reasons(log, machines, products).groupBy("reasons").agg(
        F.count("*").alias("rows"), sum_if(is_planned(state), minutes).alias("planned_min"), sum_if(is_downtime(state), minutes).alias("downtime_min"),
        F.sum("total_biscuits_made").alias("total_output"), F.sum("good_made_biscuits").alias("good_output"),
    )
    sums = sums.withColumn("run_min", F.col("planned_min") - F.col("downtime_min"))
    broken = {rule: F.array_contains("reasons", rule) for rule in RULES} | {"any": F.size("reasons") > 0}
    figures = sums.agg(
        *[F.sum(m).cast("double").alias(m) for m in MEASURES],
        *[F.coalesce(F.sum(F.when(is_broken, F.col("rows"))), F.lit(0)).alias(f"{rule}_rows") for rule, is_broken in broken.items()],
        *[F.sum(F.when(~is_broken, F.col(m))).cast("double").alias(f"{rule}_{m}") for rule, is_broken in broken.items() for m in MEASURES],
    )
    return figures.select(F.inline(F.array(*[
        F.struct(
            F.lit(rule).alias("rule"), F.lit(m).alias("measure"), F.col(f"{rule}_rows").alias("flagged_rows"),
            F.col(m).alias("value_all"), F.col(f"{rule}_{m}").alias("value_without"),
        )
        for rule in broken for m in MEASURES
    ])))


# --- oracle SQL ------------------------------------------------------------


_REASONS_SQL = f"""
    list_sort(list_filter([
        CASE WHEN {' OR '.join(f'f.{c} IS NULL' for c in LOG_COLUMNS)} THEN 'null_value' END,
        CASE WHEN f.end_date_time < f.start_date_time THEN 'end_before_start' END,
        CASE WHEN f.duration <= 0 THEN 'nonpositive_duration' END,
        CASE WHEN f.good_made_biscuits > f.total_biscuits_made THEN 'good_exceeds_total' END,
        CASE WHEN f.total_biscuits_made < 0 OR f.good_made_biscuits < 0 THEN 'negative_output' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM machines m WHERE {_nk('m.machine_name')} = {_nk('f.machine')})
             THEN 'orphan_machine' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM products p WHERE {_nk('p.product_name')} = {_nk('f.product')})
             THEN 'orphan_product' END
    ], lambda x: x IS NOT NULL))"""
QUARANTINE_LOG_ROWS_SQL = f"SELECT f.*, {_REASONS_SQL} AS reasons FROM state_log f"
ROW_CHECKS_SQL = f"SELECT * FROM ({QUARANTINE_LOG_ROWS_SQL}) WHERE len(reasons) > 0"

_MEASURES_SQL = {
    "planned_min": _sum_if(_PLANNED), "downtime_min": _sum_if(_DOWN), "run_min": f"{_sum_if(_PLANNED)} - {_sum_if(_DOWN)}",
    "total_output": "sum(total_biscuits_made)", "good_output": "sum(good_made_biscuits)",
}
KPI_ERROR_IMPACT_SQL = f"WITH q AS ({QUARANTINE_LOG_ROWS_SQL}) " + " UNION ALL ".join(
    f"""SELECT '{rule}' AS rule, '{measure}' AS measure, (SELECT count(*) FROM q WHERE {broken}) AS flagged_rows,
    (SELECT ({value})::DOUBLE FROM q) AS value_all, (SELECT ({value})::DOUBLE FROM q WHERE NOT ({broken})) AS value_without"""
    for rule, broken in [*((r, f"list_contains(reasons, '{r}')") for r in RULES), ("any", "len(reasons) > 0")]
    for measure, value in _MEASURES_SQL.items()
)
