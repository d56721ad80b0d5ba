"""SQL spellings of the shared rules, for oracle queries.

The oracle queries beside each operator restate its result in plain SQL
over the tables registered under their names (``state_log``, ``machines``,
``products``, ``target_speeds``, ``extract_lines``). They are written for an
engine with ``trim(s, chars)``, ``FILTER`` clauses and ``list`` functions,
and serve as independent tests: each joins and groups raw rows directly,
without the partial aggregation the Spark operators use.
"""

from __future__ import annotations


def nk(c: str) -> str:
    """Normalised key: lower-cased, spaces trimmed on both sides."""
    return f"lower(trim({c}, ' '))"


def pk(c: str) -> str:
    """Lower-cased, trailing spaces removed."""
    return f"lower(rtrim({c}, ' '))"


def tr(c: str) -> str:
    """Spaces trimmed on both sides, case kept."""
    return f"trim({c}, ' ')"


STATE = nk("oee_category")
PLANNED = f"({STATE} IS NOT NULL AND {STATE} NOT IN ('no (no order)', '0'))"
DOWN = f"coalesce({STATE} IN ('cc (changeover cleaning)', 'pm (maintenance)'), false)"
RUN = f"({PLANNED} AND NOT {DOWN})"


def sum_if(pred: str, value: str = "duration") -> str:
    """Sum of ``value`` over rows matching ``pred``; others add 0."""
    return f"sum(CASE WHEN {pred} THEN {value} ELSE 0 END)"


def padded(c: str) -> str:
    """Begins or ends with a space."""
    return f"({c} LIKE ' %' OR {c} LIKE '% ')"


LOG_JOINED_TARGETS = f"""
    SELECT f.machine, f.start_date_time, f.end_date_time, f.duration,
           f.total_biscuits_made, f.good_made_biscuits, f.oee_category, f.product,
           t.target_biscuits_per_hour AS tgt, t.machine IS NOT NULL AS matched
    FROM state_log f
    LEFT JOIN target_speeds t
      ON {nk('f.machine')} = {nk('t.machine')} AND {nk('f.product')} = {nk('t.product')}
"""


def log_labelled(query: str, *names: str) -> str:
    """``query`` with its names spelled as the whole log spells them at least."""
    for name in names:
        query = f"""
SELECT r.* REPLACE (l.label AS {name}) FROM ({query}) r
LEFT JOIN (SELECT {nk(name)} AS k, min({tr(name)}) AS label FROM state_log GROUP BY 1) l
  ON {nk('r.' + name)} IS NOT DISTINCT FROM l.k
"""
    return query
