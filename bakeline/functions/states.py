"""Machine-state classification.

A state is the lower-cased, trimmed ``oee_category``. Planned production time
is every non-null state except "no order" and ``0``; downtime is changeover
cleaning and maintenance; run time is planned time outside downtime. Any other
label (breakdown, start up, minor stop, running) counts as planned run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bakeline.functions.keys import norm_key

# States that are not planned production time (lower-cased, trimmed labels).
UNPLANNED_STATES = ("no (no order)", "0")
# States that count as downtime: changeover cleaning and maintenance.
DOWNTIME_STATES = ("cc (changeover cleaning)", "pm (maintenance)")
CHANGEOVER_STATE = "cc (changeover cleaning)"
MAINTENANCE_STATE = "pm (maintenance)"


def state_of(category: str | Column = "oee_category") -> Column:
    """Normalised state label."""
    return norm_key(category)


def is_planned(state: Column, unplanned=UNPLANNED_STATES) -> Column:
    """Non-null state outside the unplanned set; never null."""
    return state.isNotNull() & ~state.isin(*unplanned)


def is_downtime(state: Column, down=DOWNTIME_STATES) -> Column:
    """State in the downtime set; false for a null state."""
    return F.coalesce(state.isin(*down), F.lit(False))


def is_run(state: Column, unplanned=UNPLANNED_STATES, down=DOWNTIME_STATES) -> Column:
    """Planned and not downtime."""
    return is_planned(state, unplanned) & ~is_downtime(state, down)


def sum_if(pred: Column, value: Column, zero=0.0) -> Column:
    """``SUM(CASE WHEN pred THEN value ELSE zero END)``.

    Rows outside the predicate add zero, so a non-empty group without matching
    rows sums to 0 while an empty input stays null.
    """
    return F.sum(F.when(pred, value).otherwise(F.lit(zero)))
