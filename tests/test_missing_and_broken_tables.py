"""Missing tables are findings; unreadable ones are errors."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bakeline.plans import jobs
from bakeline.sources.store import TableStore


def test_audit_reports_every_missing_table(spark, tmp_path):
    found = jobs.data_quality_audit(spark, str(tmp_path)).where("finding = 'missing_table'")
    assert {r.table_name for r in found.collect()} == {"state_log", "machines", "products", "target_speeds"}


def test_unreadable_table_raises(spark, tmp_path):
    (tmp_path / "machines.parquet").write_text("not Parquet; made up for the test")
    with pytest.raises(Exception):
        jobs.data_quality_audit(spark, str(tmp_path))


def test_failed_replacement_keeps_the_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(spark.range(5), "t")
    with pytest.raises(Exception):
        store.replace(spark.range(9).select(F.when(F.col("id") > 7, F.raise_error(F.lit("stop"))).otherwise("x").alias("id")), "t")
    assert store.read("t").count() == 5
    store.replace(store.read("t").where("id < 2"), "t")
    assert store.read("t").count() == 2
