"""Column expressions shared by every operator: keys, states, tokens, times."""

from bakeline.functions.keys import (
    is_padded,
    norm_key,
    pad_key,
    trim_spaces,
)
from bakeline.functions.states import (
    DOWNTIME_STATES,
    UNPLANNED_STATES,
    is_downtime,
    is_planned,
    is_run,
    state_of,
    sum_if,
)

__all__ = [
    "DOWNTIME_STATES",
    "UNPLANNED_STATES",
    "is_downtime",
    "is_padded",
    "is_planned",
    "is_run",
    "norm_key",
    "pad_key",
    "state_of",
    "sum_if",
    "trim_spaces",
]
