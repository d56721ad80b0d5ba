"""What reports keep small on large logs: rows moved, and rows held by a task."""

from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest

from bakeline.operators import campaigns, misspellings, quality, timelines
from bakeline.sources.tables import LOG_SCHEMA
from bakeline.streaming import log_streams


@pytest.fixture()
def log(spark):
    """A few made-up rows, one of them from before a clock was set."""
    day = datetime(2024, 1, 5)
    rows = [("M1 ", day.replace(hour=h), day.replace(hour=h + 1), 60.0, 10, 9, "RUN (Running)", p) for h, p in enumerate(["a", "a", "b", "a"])]
    return spark.createDataFrame([*rows, rows[0], ("m1", datetime(2000, 1, 1), day, 5.0, 1, 1, None, "a")], LOG_SCHEMA)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_misspelled_products_count_names_once(spark):
    log = spark.range(40).selectExpr("if(id < 3, 'oat bits', 'oat bites') AS product")
    found = misspellings.misspelled_products(log)
    assert [tuple(r) for r in found.collect()] == [("oat bits", "oat bites", 1, 3)]
    assert "Range" not in plan(found)


def test_campaigns_read_the_log_once(log):
    found = campaigns.production_campaigns(log)
    assert plan(found).count("Scan ExistingRDD") == 1
    assert sorted((r.product, r.log_rows) for r in found.collect()) == [("a", 1), ("a", 4), ("b", 1)]


def test_timeline_holds_no_groups(log):
    assert "HashAggregate" not in plan(timelines.conflict_free_timeline(log))


@pytest.mark.parametrize("report", [
    quality.dedup_log, quality.duplicate_surplus, quality.duplicate_group_count, quality.duplicate_rows,
])
def test_copies_are_counted_after_they_moved(log, report):
    steps = plan(report(log))
    assert steps.rindex("Exchange") > steps.rindex("HashAggregate")


def test_live_board_drops_old_rows_before_it_sorts(log, monkeypatch):
    steps = plan(log_streams.current_state_stream(log))
    assert steps.rindex("MapInArrow") > steps.rindex("SortAggregate")

    monkeypatch.setattr(log_streams, "_GATHERED", 2)
    best = [(2, None), (1, "b"), (1, None), (3, "a"), (1, "a"), (0, "z"), (5, None)]
    keys = ["m", "m", "m", None, None, "n", "m"]
    rows = pa.table({"_mk": keys, "_sp": keys, "best": [{"_neg_start": s, "product": p} for s, p in best]})
    left = pa.Table.from_batches(log_streams.latest_of_each(iter(rows.to_batches(2)))).to_pylist()
    assert {r["_mk"]: tuple(r["best"].values()) for r in left} == {"m": (1, None), None: (1, "a"), "n": (0, "z")}
    assert len(left) == 3
