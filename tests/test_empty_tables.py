"""Every job runs on empty tables, and the fixed-shape reports keep their rows."""

from __future__ import annotations

import inspect
import tempfile

import pytest

from bakeline.plans import jobs
from bakeline.sources.tables import SCHEMAS, table_path


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="empty-tables-")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(folder, name))
    return folder


JOBS = sorted(
    name
    for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if fn.__module__ == jobs.__name__ and not name.startswith("_")
)


@pytest.mark.parametrize("name", JOBS)
def test_job_runs_on_empty_tables(spark, empty_dir, name):
    df = getattr(jobs, name)(spark, empty_dir)
    rows = df.collect()
    if name == "quality_scorecard":
        assert len(rows) == 7 and all(r.status == "OK" for r in rows)
    if name in ("kpi_summary", "null_counts", "observation_span", "duplicate_surplus", "padded_cell_count"):
        assert len(rows) == 1
    if name == "load_row_counts":
        assert sorted(r.table_name for r in rows) == ["machines", "products", "state_log", "target_speeds"]
