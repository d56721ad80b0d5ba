"""Streams stopped and restarted part-way must end equal to the batch result.

The log is cut into several Parquet files that land in two waves; the query
runs once per wave from the same checkpoint, in batches of one file. The
second wave also repeats rows of the first, arriving late.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from bakeline.plans import jobs
from bakeline.sources.tables import read_table
from bakeline.streaming import log_streams
from tests.compare import assert_same, duck


def _land(table, folder: str, start: int, parts: list[tuple[int, int]]) -> None:
    for i, (a, b) in enumerate(parts):
        pq.write_table(table.slice(a, b - a), os.path.join(folder, f"part-{start + i:04d}.parquet"))


@pytest.fixture()
def landed_log(odd_dir):
    """Log rows split into a first and a second wave of files."""
    table = pq.read_table(os.path.join(odd_dir, "state_log.parquet"))
    n = table.num_rows
    cuts = [0, n // 7, 2 * n // 7, 3 * n // 7, n // 2, 5 * n // 7, n]
    src = tempfile.mkdtemp(prefix="stream-src-")
    _land(table, src, 0, list(zip(cuts[:3], cuts[1:4])))
    rest = list(zip(cuts[3:-1], cuts[4:]))
    late = (0, min(50, n))
    return table, src, rest, late


RUNS = [
    ("kpi_totals", log_streams.start_kpi_totals, log_streams.read_kpi_totals, log_streams.STREAMING_KPI_TOTALS_SQL),
    ("hourly", log_streams.start_hourly_output, log_streams.read_hourly_output, log_streams.STREAMING_HOURLY_OUTPUT_SQL),
    ("current", log_streams.start_current_state, log_streams.read_current_state, log_streams.STREAMING_CURRENT_STATE_SQL),
]


@pytest.mark.parametrize("name,start,read,sql", RUNS, ids=[r[0] for r in RUNS])
def test_aggregate_stream_survives_restart(spark, landed_log, name, start, read, sql):
    table, src, rest, late = landed_log
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    q = start(log_streams.read_log_stream(spark, src, max_files_per_trigger=1), folder)
    q.awaitTermination()
    _land(table, src, 10, rest + [late])
    q = start(log_streams.read_log_stream(spark, src, max_files_per_trigger=1), folder)
    q.awaitTermination()
    # The oracle runs over exactly the rows that landed, late repeats included.
    con = duck(src)
    con.execute(f"CREATE OR REPLACE VIEW state_log AS SELECT * FROM read_parquet('{src}/*.parquet')")
    assert_same(read(spark, folder), con, sql)


def test_dedup_stream_drops_late_repeats(spark, landed_log, odd_dir):
    table, src, rest, late = landed_log
    folder = tempfile.mkdtemp(prefix="stream-dedup-")
    for wave in (None, rest + [late]):
        if wave:
            _land(table, src, 10, wave)
        q = log_streams.start_dedup(log_streams.read_log_stream(spark, src, max_files_per_trigger=1), folder)
        q.awaitTermination()
    got = spark.read.parquet(f"{folder}/distinct")
    assert_same(got, duck(odd_dir), "SELECT DISTINCT * FROM state_log")


def test_row_check_stream_survives_restart(spark, landed_log, odd_dir):
    table, src, rest, _ = landed_log
    folder = tempfile.mkdtemp(prefix="stream-checks-")
    machines, products = read_table(spark, odd_dir, "machines"), read_table(spark, odd_dir, "products")
    for wave in (None, rest):
        if wave:
            _land(table, src, 10, wave)
        q = log_streams.start_row_checks(
            log_streams.read_log_stream(spark, src, max_files_per_trigger=1), machines, products, folder
        )
        q.awaitTermination()
    got = spark.read.parquet(f"{folder}/quarantine")
    assert_same(got, duck(odd_dir), log_streams.STREAMING_ROW_CHECKS_SQL)


def test_registered_streams_match_batch(spark, small_dir):
    got = jobs.streaming_kpi_totals(spark, small_dir)
    assert_same(got, duck(small_dir), log_streams.STREAMING_KPI_TOTALS_SQL)
