"""Grouping by normalised names, labelled with a stored spelling.

Reports group machines (or products) by their normalised key and show the
smallest trimmed spelling seen in the group. ``min`` over strings cannot use
Spark's hash aggregate and falls back to a sort aggregate over every input
row, so the work is split in two levels:

1. a hash aggregate on ``(key, spelling, ...)`` with partial (map-side)
   aggregation, which shrinks the input to a handful of rows per group, then
2. a second aggregate on ``(key, ...)`` that picks the label with ``min`` and
   merges the partial measures, over that small result only.

Both levels shuffle only partial aggregates, so a hot machine that holds a
large share of the rows costs no more than any other group.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key, trim_spaces

_MERGE = {"sum": F.sum, "min": F.min, "max": F.max}


def key_col(name: str) -> str:
    """Name of the hidden key column kept for a label column."""
    return f"_{name}_key"


def labelled_aggregate(
    df: DataFrame,
    names: dict[str, str | Column],
    measures: Sequence[tuple[str, Column, str]],
    by: dict[str, Column] | None = None,
    keep_keys: bool = False,
) -> DataFrame:
    """Aggregate ``df`` by normalised names and extra keys.

    ``names`` maps an output label column to the raw name column it comes
    from. ``measures`` lists ``(alias, expression, merge)`` where ``merge`` is
    ``sum``, ``min`` or ``max`` and says how level-one partials combine.
    ``by`` maps extra grouping aliases to expressions. With ``keep_keys`` the
    normalised keys stay in the output as ``_<label>_key``.
    """
    by = by or {}
    lvl1_keys = []
    for label, raw in names.items():
        lvl1_keys.append(norm_key(raw).alias(key_col(label)))
        lvl1_keys.append(trim_spaces(raw).alias(f"_{label}_spelling"))
    lvl1_keys += [c.alias(a) for a, c in by.items()]
    lvl1_aggs = [e.alias(a) for a, e, _ in measures] or [F.count(F.lit(1)).alias("_n")]
    lvl1 = df.groupBy(*lvl1_keys).agg(*lvl1_aggs)
    lvl2_keys = [key_col(label) for label in names] + list(by)
    out = lvl1.groupBy(*lvl2_keys).agg(
        *[F.min(f"_{label}_spelling").alias(label) for label in names],
        *[_MERGE[m](a).alias(a) for a, _, m in measures],
    )
    cols = list(names) + list(by) + [a for a, _, _ in measures]
    if keep_keys:
        cols += [key_col(label) for label in names]
    return out.select(*cols)


def pick_labels(df: DataFrame, names: dict[str, str | Column]) -> DataFrame:
    """Distinct ``(key, label)`` per name column, via the two-level scheme."""
    return labelled_aggregate(df, names, [], keep_keys=True)


def log_labels(*names: str):
    """Decorator: label a report's machines or products by the whole log.

    The wrapped function takes the log first and labels each output row by the
    spellings in that row's group. This puts the smallest trimmed spelling of
    the whole log in its place, so a name reads the same in every row."""

    def wrap(report):
        @wraps(report)
        def labelled(log: DataFrame, *args, **kwargs) -> DataFrame:
            out = report(log, *args, **kwargs)
            columns = out.columns
            for name in names:
                spelled = log.select(norm_key(name).alias("_k"), trim_spaces(name).alias("_s")).distinct()
                labels = spelled.groupBy("_k").agg(F.min("_s").alias("_label"))
                out = out.join(labels, norm_key(out[name]).eqNullSafe(labels["_k"]), "left").withColumn(name, F.col("_label")).drop("_k", "_label")
            return out.select(*columns)

        return labelled

    return wrap
