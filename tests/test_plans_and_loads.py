"""Physical plans, extract parsing rules and load behaviour.

Extract lines and file names below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F
from bakeline.operators import cleaning, kpis, rules
from bakeline.operators.suggest import orphan_name_suggestions
from bakeline.plans import audit, jobs, refresh
from bakeline.sources import merge
from bakeline.sources.store import TableStore
from bakeline.sources.tables import EXTRACT_LINES_SCHEMA, read_table
from bakeline.streaming.sinks import latest_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf_in_reports(spark, small_dir):
    for job in (jobs.machine_performance, jobs.quality_scorecard, jobs.state_runs, jobs.hourly_machine_utilization,
                jobs.ingest_extracts, jobs.approx_distinct_products):
        plan = _plan(job(spark, small_dir))
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, small_dir):
    log = read_table(spark, small_dir, "state_log")
    plan = _plan(rules.nonpositive_durations(log))
    assert "PushedFilters: [IsNotNull(duration), LessThanOrEqual(duration,0.0)]" in plan
    plan = _plan(kpis.kpi_summary(log))
    assert "ReadSchema: struct<duration:double,total_biscuits_made:bigint,good_made_biscuits:bigint,oee_category:string>" in plan


def test_small_targets_are_broadcast(spark, small_dir):
    log = read_table(spark, small_dir, "state_log")
    t = read_table(spark, small_dir, "target_speeds")
    df = cleaning.attach_targets(log, t)
    df.write.format("noop").mode("overwrite").save()
    assert "BroadcastHashJoin" in _plan(df)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, EXTRACT_LINES_SCHEMA)


FACT_HEADER = "Machine,StartDateTime,EndDateTime,Duration,TotalBiscuitsMade,GoodMadeBiscuits,OEE_Category,Product"


def test_failed_load_keeps_earlier_table(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    good = _lines(spark, {"machines_a.csv": ["Machine Name,Machine Type", "M1 ,Baking"]})
    refresh.load_extracts(good, store)
    bad = _lines(spark, {"machines_b.csv": ["Machine Name,Machine Type", "M2 ,Baking,extra"]})
    refresh.load_extracts(bad, store)
    assert [r.machine_name for r in store.read("machines").collect()] == ["M1 "]


def test_nightly_refresh_is_repeatable(spark, small_dir):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    first = {r.output_name: r.row_count for r in jobs.nightly_oee_refresh(spark, small_dir, store).collect()}
    sc1 = sorted(store.read("quality_scorecard").collect())
    second = {r.output_name: r.row_count for r in jobs.nightly_oee_refresh(spark, small_dir, store).collect()}
    assert first == second
    assert sorted(store.read("quality_scorecard").collect()) == sc1
    assert first["quality_scorecard"] == 7


def test_merges_replace_the_dimension_of_a_store(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for name, job in (("machines", jobs.merge_machine_extracts), ("target_speeds", jobs.merge_target_extracts)):
        columns = read_table(spark, small_dir, name).columns
        first = job(spark, small_dir, store).select(*columns).collect()
        assert store.read(name).columns == columns
        job(spark, small_dir, store)
        assert sorted(first, key=str) == sorted(store.read(name).collect(), key=str)


def test_suggestion_for_a_name_unlike_any_other(spark):
    log = spark.createDataFrame([("Oven Line 1",), ("",), ("mixr a",)], "machine string")
    machines = spark.createDataFrame([("Dough Mixer 12",), ("Mixer A",), ("Case Packer",), (None,)], "machine_name string")
    found = orphan_name_suggestions(log, machines).select("orphan", "distance", "suggestion").collect()
    names = machines.select(F.lower("machine_name").alias("name")).dropna()
    pairs = log.select(F.lower("machine").alias("orphan")).crossJoin(names)
    nearest = pairs.groupBy("orphan").agg(F.min(F.struct(F.levenshtein("orphan", "name"), "name")).alias("n")).collect()
    assert sorted(found) == sorted((r.orphan, *r.n) for r in nearest)


def test_audit_reports_missing_table(spark, small_dir):
    tables = {n: read_table(spark, small_dir, n) for n in ("state_log", "machines", "products")}
    tables["target_speeds"] = None
    out = audit.data_quality_audit(tables)
    missing = out.where(F.col("finding") == "missing_table").collect()
    assert [(r.table_name, r.section) for r in missing] == [("target_speeds", "nulls")]
    logic = {r.finding: r["count"] for r in out.where(F.col("section") == "logic").collect()}
    assert set(logic) == {"end_before_start", "good_exceeds_total", "nonpositive_duration", "negative_output"}


def test_audit_job_with_missing_table_file(spark, small_dir):
    from bakeline.sources.tables import table_path

    folder = tempfile.mkdtemp(prefix="three-tables-")
    for name in ("state_log", "machines", "products"):
        read_table(spark, small_dir, name).write.parquet(table_path(folder, name))
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    out = jobs.data_quality_audit(spark, folder, store)
    missing = [(r.section, r.table_name) for r in out.where(F.col("finding") == "missing_table").collect()]
    assert missing == [("nulls", "target_speeds")]
    assert out.where(F.col("table_name") == "target_speeds").count() == 1


def test_failed_replace_leaves_old_table(spark):
    store = TableStore(spark, root=tempfile.mkdtemp(prefix="store-"))
    store.replace(spark.range(5).toDF("x"), "t")
    failing = spark.range(5).toDF("x").select(
        F.when(F.col("x") == 3, F.raise_error(F.lit("made-up failure for the test"))).otherwise(F.col("x")).alias("x")
    )
    with pytest.raises(Exception):
        store.replace(failing, "t")
    assert sorted(r.x for r in store.read("t").collect()) == [0, 1, 2, 3, 4]


def test_checked_tables_hold_each_row_once_by_status(spark, small_dir, tmp_path):
    store = TableStore(spark, root=str(tmp_path))
    tagged = jobs.quarantine_log_rows(spark, small_dir, store)
    assert tagged.count() == read_table(spark, small_dir, "state_log").count()
    parts = {r.status: r for r in store.read("state_log_checked").groupBy("status").agg(F.min(F.size("reasons")).alias("least"), F.max(F.size("reasons")).alias("most")).collect()}
    assert parts["clean"].most == 0 and parts["quarantined"].least >= 1
    bad = jobs.quarantine_bad_extract_lines(spark, small_dir, store)
    lines = store.read("extract_lines_checked")
    assert lines.where("status = 'quarantined'").count() == bad.count() > 0
    assert lines.where("status = 'clean' AND (line IS NOT NULL OR reason IS NOT NULL)").isEmpty()


def test_newest_row_per_key_keeps_its_nulls(spark):
    rows = [("a", 1, "x", 0), ("a", None, "y", 1), (None, 5, None, 0), (None, 6, "z", 2), ("b", 2, "w", 1)]
    changes = spark.createDataFrame(rows, "k string, n int, s string, batch_id bigint")
    assert set(map(tuple, latest_rows(changes, ["k"]).collect())) == {("a", None, "y"), (None, 6, "z"), ("b", 2, "w")}
