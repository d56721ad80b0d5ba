"""Name normalisation.

Machine and product names arrive padded and in mixed case. Three ways of
comparing them are used across the reports:

* ``norm_key``: lower-cased, spaces (U+0020) trimmed on both sides. Used to
  group machines, products and states and to match them to dimensions.
* ``pad_key``: lower-cased, trailing spaces removed, leading spaces kept. Used
  by the scorecard and duplicate checks, where ``' M1'`` and ``'M1 '`` differ.
* the exact stored value, for padding findings and exact de-duplication.

Spark's ``trim``/``rtrim`` remove U+0020 only; tabs and no-break spaces stay.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: str | Column) -> Column:
    """Remove leading and trailing spaces (U+0020 only)."""
    return F.trim(_col(c))


def norm_key(c: str | Column) -> Column:
    """Lower-cased value with surrounding spaces removed."""
    return F.lower(F.trim(_col(c)))


def pad_key(c: str | Column) -> Column:
    """Lower-cased value with trailing spaces removed; leading spaces count."""
    return F.lower(F.rtrim(_col(c)))


def is_padded(c: str | Column) -> Column:
    """True when the value begins or ends with a space; null for null."""
    c = _col(c)
    return c.startswith(" ") | c.endswith(" ")


def hour_start(c: str | Column) -> Column:
    """Start of the clock hour of a zone-less timestamp, without any zone.

    ``date_trunc`` goes through the session time zone; building the value
    from its fields keeps wall-clock hours exact on every session.
    """
    c = _col(c)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def day_start(c: str | Column) -> Column:
    """Midnight of the calendar day of a zone-less timestamp."""
    return F.to_date(_col(c)).cast("timestamp_ntz")
