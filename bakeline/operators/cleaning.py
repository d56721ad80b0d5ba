"""The cleaned log and target views, and the row-level target lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key, pad_key, trim_spaces
from bakeline.sources.tables import LOG_COLUMNS
from bakeline.functions.sql import LOG_JOINED_TARGETS as _JOINED, nk as _nk, tr as _tr


def machine_product_key(machine: str | Column, product: str | Column) -> Column:
    """Key equal for two rows exactly when both normalised names are equal.

    The machine key is prefixed with its length, so no separator inside a
    name can make two different pairs collide. Null when either name is null.
    """
    m, p = norm_key(machine), norm_key(product)
    return F.concat(F.char_length(m).cast("string"), F.lit(":"), m, F.lit("|"), p)


def clean_log(log: DataFrame) -> DataFrame:
    """Names and state labels trimmed, case kept, plus the machine-product key.

    No row is dropped or repaired.
    """
    return log.select(
        trim_spaces("machine").alias("machine"),
        "start_date_time",
        "end_date_time",
        "duration",
        "total_biscuits_made",
        "good_made_biscuits",
        trim_spaces("oee_category").alias("oee_category"),
        trim_spaces("product").alias("product"),
        machine_product_key("machine", "product").alias("machine_product_key"),
    )


def clean_targets(targets: DataFrame) -> DataFrame:
    """Target speeds with trimmed names and the same key as the cleaned log."""
    return targets.select(
        trim_spaces("machine").alias("machine"),
        trim_spaces("product").alias("product"),
        "target_biscuits_per_hour",
        machine_product_key("machine", "product").alias("machine_product_key"),
    )


def attach_targets(log: DataFrame, targets: DataFrame) -> DataFrame:
    """Each cleaned log row with the rated speed of its machine and product.

    A row matching k target rows appears k times; a row without a match, or
    with a null name, appears once with a null speed. The join runs on the
    two normalised names; Spark broadcasts the targets when they are small
    enough by its size estimate, and adaptive execution splits skewed keys
    of a shuffled join.
    """
    lg = clean_log(log)
    t = clean_targets(targets).select(
        F.col("machine_product_key").alias("_tkey"),
        F.col("target_biscuits_per_hour").alias("target_per_hour"),
    ).where(F.col("_tkey").isNotNull())
    return lg.join(t, lg["machine_product_key"] == t["_tkey"], "left").select(
        *LOG_COLUMNS, "target_per_hour"
    )


# --- oracle SQL ------------------------------------------------------------


def _key_sql(m: str, p: str) -> str:
    return f"length({_nk(m)})::VARCHAR || ':' || {_nk(m)} || '|' || {_nk(p)}"


CLEAN_LOG_SQL = f"""
SELECT {_tr('machine')} AS machine, start_date_time, end_date_time, duration, total_biscuits_made,
       good_made_biscuits, {_tr('oee_category')} AS oee_category, {_tr('product')} AS product,
       {_key_sql('machine', 'product')} AS machine_product_key
FROM state_log
"""
CLEAN_TARGETS_SQL = f"""
SELECT {_tr('machine')} AS machine, {_tr('product')} AS product, target_biscuits_per_hour,
       {_key_sql('machine', 'product')} AS machine_product_key
FROM target_speeds
"""
ATTACH_TARGETS_SQL = f"""
SELECT {_tr('machine')} AS machine, start_date_time, end_date_time, duration, total_biscuits_made,
       good_made_biscuits, {_tr('oee_category')} AS oee_category, {_tr('product')} AS product,
       tgt AS target_per_hour
FROM ({_JOINED})
"""


KEY_MODES = ("pad", "trim", "exact")


def normalize_keys(df: DataFrame, cols: list[str], key_mode: str = "trim") -> DataFrame:
    """Normalise name columns in place for comparison.

    ``trim``: lower-cased, spaces trimmed on both sides; ``pad``: lower-cased,
    trailing spaces removed (a leading space still counts); ``exact``: the
    stored value. Applying a mode twice changes nothing.
    """
    if key_mode not in KEY_MODES:
        raise ValueError(f"key_mode must be one of {KEY_MODES}")
    if key_mode == "exact":
        return df
    fn = norm_key if key_mode == "trim" else pad_key
    return df.withColumns({c: fn(c) for c in cols})
