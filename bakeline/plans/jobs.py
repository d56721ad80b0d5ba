"""Runnable jobs: each reads the stored tables under ``data_dir`` and returns
the result DataFrame of one report.

Jobs whose report is meant to be kept also write it as a table under the
shared folder named by ``spark.checkpoint.dir`` (see ``TableStore``) and
return the written table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bakeline.operators import (
    analytics,
    approx,
    campaigns,
    checks,
    cleaning,
    discovery,
    kpis,
    lines,
    profiling,
    quality,
    rules,
    speeds,
    suggest,
    timeline,
    timelines,
)
from bakeline.plans import audit, refresh, scorecard
from bakeline.sources import extracts, merge
from bakeline.sources.store import TableStore
from bakeline.sources.tables import STAR_TABLES, path_exists, read_table, table_path
from bakeline.streaming import audit_stream, extract_stream, log_streams
from bakeline.streaming.sinks import stream_folder


def _t(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def _star(spark: SparkSession, data_dir: str, declared: bool = True) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n, declared) for n in STAR_TABLES}


# --- data quality ---------------------------------------------------------

def quality_scorecard(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Seven OK/ERROR data checks over the log and name dimensions; writes the scorecard table."""
    log, machines, products = _t(spark, data_dir, "state_log", "machines", "products")
    store = store or TableStore(spark)
    store.replace(scorecard.quality_scorecard(log, machines, products), "quality_scorecard")
    return store.read("quality_scorecard")


def _optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The stored table as stored, or None when it is missing."""
    path = table_path(data_dir, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def data_quality_audit(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Every finding of the audit (nulls, duplicates, logic, padding, orphans) as one table; writes it."""
    tables = {n: _optional(spark, data_dir, n) for n in STAR_TABLES}
    store = store or TableStore(spark)
    store.replace(audit.data_quality_audit(tables), "data_quality_audit")
    return store.read("data_quality_audit")


def null_profile(spark, data_dir):
    """Null cells per column of each star table, as stored, with a status per column."""
    return profiling.null_profile(_star(spark, data_dir, declared=False))


def null_counts(spark, data_dir):
    """One row with the null count of each log column."""
    return profiling.null_counts(*_t(spark, data_dir, "state_log"))


def incomplete_rows(spark, data_dir):
    """Log rows missing at least one value."""
    return rules.incomplete_rows(*_t(spark, data_dir, "state_log"))


def reversed_intervals(spark, data_dir):
    """Log rows that end before they start."""
    return rules.reversed_intervals(*_t(spark, data_dir, "state_log"))


def invalid_time_rows(spark, data_dir):
    """Log rows ending before they start or with a negative duration."""
    return rules.invalid_time_rows(*_t(spark, data_dir, "state_log"))


def nonpositive_durations(spark, data_dir):
    """Log rows with a zero or negative duration."""
    return rules.nonpositive_durations(*_t(spark, data_dir, "state_log"))


def good_exceeds_total(spark, data_dir):
    """Log rows with more good units than units made."""
    return rules.good_exceeds_total_rows(*_t(spark, data_dir, "state_log"))


def negative_output(spark, data_dir):
    """Log rows with a negative unit count."""
    return rules.negative_output_rows(*_t(spark, data_dir, "state_log"))


def duration_mismatch_rows(spark, data_dir):
    """Log rows whose recorded duration disagrees with their times by over a minute."""
    return rules.duration_mismatch_rows(*_t(spark, data_dir, "state_log"))


def product_pack_consistency(spark, data_dir):
    """Products whose pallet arithmetic fails or has gaps."""
    return rules.product_pack_consistency(*_t(spark, data_dir, "products"))


def padded_values(spark, data_dir):
    """Distinct machine and product names with a leading or trailing space, per table and column."""
    return quality.padded_values(_star(spark, data_dir))


def padded_pairs(spark, data_dir):
    """Distinct machine-product pairs of the log where either name is padded."""
    return quality.padded_pairs(*_t(spark, data_dir, "state_log"))


def padded_cell_count(spark, data_dir):
    """Number of padded name cells across the log and the name dimensions."""
    return quality.padded_cell_count(_star(spark, data_dir))


def orphan_machines(spark, data_dir):
    """Normalised log machine names missing from the machine dimension, with row counts."""
    return quality.orphan_machines(*_t(spark, data_dir, "state_log", "machines"))


def orphan_products(spark, data_dir):
    """Normalised log product names missing from the product dimension, with row counts."""
    return quality.orphan_products(*_t(spark, data_dir, "state_log", "products"))


def orphan_machine_rows(spark, data_dir):
    """Log rows whose machine has no dimension row when trailing spaces and case are ignored."""
    return quality.orphan_machine_rows(*_t(spark, data_dir, "state_log", "machines"))


def orphan_product_rows(spark, data_dir):
    """Log rows whose product has no dimension row when trailing spaces and case are ignored."""
    return quality.orphan_product_rows(*_t(spark, data_dir, "state_log", "products"))


def duplicate_rows(spark, data_dir):
    """Groups of complete-duplicate log rows with their sizes."""
    return quality.duplicate_rows(*_t(spark, data_dir, "state_log"))


def duplicate_group_count(spark, data_dir):
    """Number of complete-duplicate groups in the log."""
    return quality.duplicate_group_count(*_t(spark, data_dir, "state_log"))


def duplicate_surplus(spark, data_dir):
    """Copies beyond the first over all complete-duplicate groups."""
    return quality.duplicate_surplus(*_t(spark, data_dir, "state_log"))


def duplicate_machine_keys(spark, data_dir):
    """Machine names listed more than once in the machine dimension."""
    return quality.duplicate_machine_keys(*_t(spark, data_dir, "machines"))


def duplicate_product_keys(spark, data_dir):
    """Product names listed more than once in the product dimension."""
    return quality.duplicate_product_keys(*_t(spark, data_dir, "products"))


def duplicate_target_keys(spark, data_dir):
    """Machine-product pairs with several target speed rows."""
    return quality.duplicate_target_keys(*_t(spark, data_dir, "target_speeds"))


def spelling_variants(spark, data_dir):
    """Product names spelt several ways that differ only in case or spaces."""
    return quality.spelling_variants(*_t(spark, data_dir, "products"))


def dedup_log(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The log without exact repeats; writes the de-duplicated table."""
    store = store or TableStore(spark)
    store.replace(quality.dedup_log(*_t(spark, data_dir, "state_log")), "state_log_dedup")
    return store.read("state_log_dedup")


# --- profiling --------------------------------------------------------------

def observation_span(spark, data_dir):
    """Rows, first start, last end and calendar days covered by the log."""
    return profiling.observation_span(*_t(spark, data_dir, "state_log"))


def column_profile(spark, data_dir):
    """Position, type and longest text value of every column of the star tables."""
    return profiling.column_profile(_star(spark, data_dir, declared=False))


def machine_time(spark, data_dir):
    """Rows, minutes and hours logged per machine over all states."""
    return profiling.machine_time(*_t(spark, data_dir, "state_log"))


def product_quality(spark, data_dir):
    """Units made, good and scrapped, and quality rate per product."""
    return profiling.product_quality(*_t(spark, data_dir, "state_log"))


def monthly_product_quality(spark, data_dir):
    """Quality rate per product and calendar month."""
    return profiling.monthly_product_quality(*_t(spark, data_dir, "state_log"))


def load_preview(spark, data_dir):
    """Three stored log rows for a quick look."""
    return profiling.load_preview(*_t(spark, data_dir, "state_log"))


def candidate_keys(spark, data_dir):
    """Smallest sets of columns that identify a row, per stored table."""
    return discovery.candidate_keys({n: read_table(spark, data_dir, n) for n in discovery.KEYED_TABLES})


def column_references(spark, data_dir):
    """Columns whose values nearly all occur in another column of any table."""
    return discovery.column_references({n: read_table(spark, data_dir, n) for n in discovery.LINKED_TABLES})


# --- cleaned views and production measures ----------------------------------

def clean_log(spark, data_dir):
    """The cleaned log: trimmed names and labels plus the machine-product key."""
    return cleaning.clean_log(*_t(spark, data_dir, "state_log"))


def clean_targets(spark, data_dir):
    """The cleaned target speeds with the same machine-product key."""
    return cleaning.clean_targets(*_t(spark, data_dir, "target_speeds"))


def attach_targets(spark, data_dir):
    """Each cleaned log row with the rated speed of its machine and product."""
    return cleaning.attach_targets(*_t(spark, data_dir, "state_log", "target_speeds"))


def kpi_summary(spark, data_dir):
    """Planned, down and run minutes, units made and good units over the whole log."""
    return kpis.kpi_summary(*_t(spark, data_dir, "state_log"))


def machine_performance(spark, data_dir):
    """Per machine: planned and down minutes, output, expected output and performance."""
    return kpis.machine_performance(*_t(spark, data_dir, "state_log", "target_speeds"))


def downtime_by_cause(spark, data_dir):
    """Changeover and maintenance minutes, downtime hours and cause shares."""
    return kpis.downtime_by_cause(*_t(spark, data_dir, "state_log"))


def category_breakdown(spark, data_dir):
    """Rows, minutes and output per machine state."""
    return kpis.category_breakdown(*_t(spark, data_dir, "state_log"))


def machine_daily_kpis(spark, data_dir):
    """Production measures and performance per machine and start day."""
    return kpis.machine_daily_kpis(*_t(spark, data_dir, "state_log", "target_speeds"))


def machine_product_performance(spark, data_dir):
    """Performance per machine and product, flagging pairs without a target."""
    return kpis.machine_product_performance(*_t(spark, data_dir, "state_log", "target_speeds"))


def machine_type_kpis(spark, data_dir):
    """Production measures and performance per machine type."""
    return kpis.machine_type_kpis(*_t(spark, data_dir, "state_log", "machines", "target_speeds"))


def kpi_rollup(spark, data_dir):
    """Production measures by machine within type, by type and overall."""
    return kpis.kpi_rollup(*_t(spark, data_dir, "state_log", "machines"))


def machine_oee(spark, data_dir):
    """Availability, performance, quality and OEE per machine."""
    return kpis.machine_oee(*_t(spark, data_dir, "state_log", "target_speeds"))


def machine_shift_kpis(spark, data_dir):
    """Production measures and performance per machine and shift."""
    return kpis.machine_shift_kpis(*_t(spark, data_dir, "state_log", "target_speeds"))


def line_oee(spark, data_dir):
    """Availability, performance, quality and OEE per production line and day."""
    return kpis.line_oee(*_t(spark, data_dir, "state_log", "machine_lines", "target_speeds"))


def machine_daily_oee(spark, data_dir):
    """Availability, performance, quality and OEE per machine and start day."""
    return kpis.machine_daily_oee(*_t(spark, data_dir, "state_log", "target_speeds"))


def breakdown_reliability(spark, data_dir):
    """Breakdown events, MTBF and MTTR per machine."""
    return timeline.breakdown_reliability(*_t(spark, data_dir, "state_log"))


def rolling_7day_performance(spark, data_dir):
    """Output and performance per machine over the trailing seven days."""
    return kpis.rolling_7day_performance(*_t(spark, data_dir, "state_log", "target_speeds"))


def target_coverage_gaps(spark, data_dir):
    """Machine-product pairs run in planned states without any target speed."""
    return kpis.target_coverage_gaps(*_t(spark, data_dir, "state_log", "target_speeds"))


def output_in_stopped_states(spark, data_dir):
    """Output booked while machines were down or had no order."""
    return kpis.output_in_stopped_states(*_t(spark, data_dir, "state_log"))


def top_downtime_machines(spark, data_dir):
    """The ten machines with the most changeover and maintenance minutes."""
    return kpis.top_downtime_machines(*_t(spark, data_dir, "state_log"))


def machine_state_minutes(spark, data_dir):
    """Minutes per machine and state with each state's share."""
    return kpis.machine_state_minutes(*_t(spark, data_dir, "state_log"))


def maintenance_stats(spark, data_dir):
    """Maintenance events, mean repair minutes and run minutes between them per machine."""
    return kpis.maintenance_stats(*_t(spark, data_dir, "state_log"))


def longest_downtime_events(spark, data_dir):
    """The three longest changeover or maintenance intervals per machine."""
    return kpis.longest_downtime_events(*_t(spark, data_dir, "state_log"))


def line_stop_causes(spark, data_dir):
    """Minutes each machine was down, and was the only one of its line that was."""
    return lines.line_stop_causes(*_t(spark, data_dir, "state_log", "machine_lines"))


def line_time_losses(spark, data_dir):
    """Minutes per line, month and state: good output, scrap, slow running, unrated."""
    return lines.line_time_losses(*_t(spark, data_dir, "state_log", "machine_lines", "target_speeds"))


def demonstrated_speeds(spark, data_dir):
    """The 90th percentile of each machine's speeds on a product against its target."""
    return speeds.demonstrated_speeds(*_t(spark, data_dir, "state_log", "target_speeds"))


def peer_speed_gaps(spark, data_dir):
    """Output that each machine misses against the best quarter of its peers."""
    return speeds.peer_speed_gaps(*_t(spark, data_dir, "state_log", "machines"))


def kpi_error_impact(spark, data_dir):
    """Headline measures with and without the rows that break each rule."""
    return checks.kpi_error_impact(*_t(spark, data_dir, "state_log", "machines", "products"))


def production_campaigns(spark, data_dir):
    """Stretches on one product per machine, with their times and output."""
    return campaigns.production_campaigns(*_t(spark, data_dir, "state_log"))


def weekly_pallet_output(spark, data_dir):
    """Good output per product and week in units, cases and pallets."""
    return campaigns.weekly_pallet_output(*_t(spark, data_dir, "state_log", "machines", "products"))


# --- timelines ---------------------------------------------------------------

def timeline_gaps_overlaps(spark, data_dir):
    """Gaps and overlaps between consecutive intervals of each machine."""
    return timeline.timeline_gaps_overlaps(*_t(spark, data_dir, "state_log"))


def changeover_transitions(spark, data_dir):
    """From-to counts of product changes between consecutive rows of each machine."""
    return timeline.changeover_transitions(*_t(spark, data_dir, "state_log"))


def changeover_duration_by_pair(spark, data_dir):
    """Changeover minutes per from-to product pair."""
    return timeline.changeover_duration_by_pair(*_t(spark, data_dir, "state_log"))


def state_runs(spark, data_dir):
    """Runs of consecutive rows with equal states per machine."""
    return timeline.state_runs(*_t(spark, data_dir, "state_log"))


def hourly_machine_utilization(spark, data_dir):
    """Run, down and unplanned minutes per machine and clock hour."""
    return timeline.hourly_machine_utilization(*_t(spark, data_dir, "state_log"))


def daily_state_minutes(spark, data_dir):
    """Minutes per calendar day and state, intervals split at midnight."""
    return timeline.daily_state_minutes(*_t(spark, data_dir, "state_log"))


# --- extracts -------------------------------------------------------------------


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "extract_lines")


def ingest_extracts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load all landed extracts into the star tables; returns the loaded fact rows."""
    store = store or TableStore(spark)
    refresh.load_extracts(_lines(spark, data_dir), store)
    return store.read("state_log")


def extract_load_status(spark, data_dir):
    """Per extract file: target table, loaded or failed, rows and error."""
    return extracts.extract_load_status(_lines(spark, data_dir))


def parse_extract_timestamps(spark, data_dir):
    """Raw and parsed start and end times of every well-formed fact line."""
    return extracts.parse_extract_timestamps(_lines(spark, data_dir))


def normalize_extract_headers(spark, data_dir):
    """Each extract file's header fields as loaded."""
    return extracts.normalize_extract_headers(_lines(spark, data_dir))


def late_extract_rows(spark, data_dir):
    """Per fact file: lines, parsed starts and lines starting before the file's week."""
    return extracts.late_extract_rows(_lines(spark, data_dir))


def load_row_counts(spark, data_dir):
    """Rows each star table receives from the extract load."""
    return extracts.load_row_counts(extracts.extract_load_status(_lines(spark, data_dir)))


def quarantine_bad_extract_lines(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Parse fact lines once and write them to one table, apart by status.

    Partition ``quarantined`` holds the problem lines, which are returned, and
    ``clean`` the typed rows of the others, without their text."""
    bad = F.col("reason").isNotNull()
    checked = _by_status(extracts.checked_fact_lines(_lines(spark, data_dir)), bad).withColumn("line", F.when(bad, F.col("line")))
    store = store or TableStore(spark)
    store.replace(checked, "extract_lines_checked", partition_by=["status"])
    stored = store.read("extract_lines_checked", checked.schema)
    return stored.where("status = 'quarantined'").select("file_name", "line_no", "reason", "line")


def _dimension(spark: SparkSession, data_dir: str, name: str, store: TableStore | None) -> DataFrame:
    """A dimension as the caller's store holds it, else as the data folder does."""
    return store.read(name) if store and store.exists(name) else read_table(spark, data_dir, name)


def _replace_dimension(merged: DataFrame, name: str, store: TableStore) -> DataFrame:
    """Write where each merged row came from, then replace the dimension."""
    store.replace(merged, f"{name}_sources")
    merged = store.read(f"{name}_sources")
    store.replace(merged.drop("source"), name)
    return merged


def merge_machine_extracts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """The machine dimension upserted from loaded machine files; writes it."""
    lines = _lines(spark, data_dir)
    merged = merge.merge_machine_extracts(
        _dimension(spark, data_dir, "machines", store), extracts.loaded_rows(lines, "machines")
    )
    return _replace_dimension(merged, "machines", store or TableStore(spark, namespace="dimensions"))


def merge_target_extracts(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Target speeds upserted from loaded target files; writes them."""
    lines = _lines(spark, data_dir)
    merged = merge.merge_target_extracts(
        _dimension(spark, data_dir, "target_speeds", store), extracts.loaded_rows(lines, "target_speeds")
    )
    return _replace_dimension(merged, "target_speeds", store or TableStore(spark, namespace="dimensions"))


def nightly_oee_refresh(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load, audit and report in one run; returns rows written per table."""
    # The nightly run keeps its own namespace, so its tables never replace
    # those written by the individual jobs.
    return refresh.nightly_oee_refresh(_lines(spark, data_dir), store or TableStore(spark, namespace="nightly"))


def versioned_fact_table(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Publish the fact table date by date, undo the last load and list the versions kept."""
    table = refresh.publish_fact_loads(_lines(spark, data_dir), store or TableStore(spark, namespace="versioned"))
    table.undo()
    return table.kept().select(F.to_date("label", "yyyyMMdd").alias("load_date"), "is_current", "row_count", "new_rows")


# --- row quarantine ---------------------------------------------------------------


def _by_status(rows: DataFrame, bad: Column) -> DataFrame:
    """Add ``status``, by which a checked table is partitioned."""
    return rows.withColumn("status", F.when(bad, "quarantined").otherwise("clean"))


def quarantine_log_rows(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Write every log row with its reasons, clean and quarantined rows apart."""
    log, machines, products = _t(spark, data_dir, "state_log", "machines", "products")
    store = store or TableStore(spark)
    checked = _by_status(checks.quarantine_log_rows(log, machines, products), F.size("reasons") > 0)
    store.replace(checked, "state_log_checked", partition_by=["status"])
    return store.read("state_log_checked", checked.schema).drop("status")


# --- streams ------------------------------------------------------------------------


def _log_source(data_dir: str) -> str:
    return f"{data_dir.rstrip('/')}/state_log.parquet*"


def streaming_kpi_totals(spark, data_dir):
    """Running production totals per machine from the log read as a stream."""
    src = _log_source(data_dir)
    return log_streams.streaming_kpi_totals(spark, src, stream_folder(spark, "kpi_totals", src))


def streaming_hourly_output(spark, data_dir):
    """Hourly output per machine by event time from the log stream."""
    src = _log_source(data_dir)
    return log_streams.streaming_hourly_output(spark, src, stream_folder(spark, "hourly_output", src))


def streaming_current_state(spark, data_dir):
    """Each machine's latest state and product from the log stream."""
    src = _log_source(data_dir)
    return log_streams.streaming_current_state(spark, src, stream_folder(spark, "current_state", src))


def streaming_row_checks(spark, data_dir):
    """Rule-breaking rows of the log stream appended to a quarantine table."""
    src = _log_source(data_dir)
    machines, products = _t(spark, data_dir, "machines", "products")
    return log_streams.streaming_row_checks(spark, src, machines, products, stream_folder(spark, "row_checks", src))


def streaming_dedup_log(spark, data_dir):
    """Each distinct row of the log stream emitted once."""
    src = _log_source(data_dir)
    return log_streams.streaming_dedup_log(spark, src, stream_folder(spark, "dedup_log", src))


def incremental_extract_load(spark, data_dir):
    """Extract files loaded once each as they land, across restarts."""
    src = f"{data_dir.rstrip('/')}/extract_lines.parquet*"
    return extract_stream.incremental_extract_load(spark, src, stream_folder(spark, "extract_load", src))


def incremental_audit(spark, data_dir, store=None):
    """The audit of all landed extracts, of which only new files are read."""
    src = f"{data_dir.rstrip('/')}/extract_lines.parquet*"
    return audit_stream.incremental_audit(spark, src, stream_folder(spark, "audit", src), store or TableStore(spark, namespace="audit"))


# --- timelines without overlaps and planning ------------------------------------------


def conflict_free_timeline(spark, data_dir):
    """Each machine's timeline in which every minute counts once."""
    return timelines.conflict_free_timeline(*_t(spark, data_dir, "state_log"))


def breakdown_survival(spark, data_dir):
    """Share of machines that run a number of hours without a breakdown."""
    return timelines.breakdown_survival(*_t(spark, data_dir, "state_log", "machines"))


def estimated_targets(spark, data_dir):
    """Target speeds of all machines on all products, estimated from the others."""
    return speeds.estimated_targets(*_t(spark, data_dir, "target_speeds"))


# --- approximate and analytical reports ----------------------------------------------


def approx_duration_quantiles(spark, data_dir):
    """Approximate duration median, p90 and p99 per state."""
    return approx.approx_duration_quantiles(*_t(spark, data_dir, "state_log"))


def approx_distinct_products(spark, data_dir):
    """Estimated distinct products per machine, from mergeable sketches."""
    return approx.approx_distinct_products(*_t(spark, data_dir, "state_log"))


def approx_heavy_pairs(spark, data_dir):
    """Machine-product pairs holding more than 0.1% of the log rows."""
    return approx.approx_heavy_pairs(*_t(spark, data_dir, "state_log"))


def orphan_name_suggestions(spark, data_dir):
    """Closest dimension name for each orphan machine name, by edit distance."""
    return suggest.orphan_name_suggestions(*_t(spark, data_dir, "state_log", "machines"))


def downtime_forecast(spark, data_dir):
    """Seven-day downtime forecast per machine from trend and weekday pattern."""
    return analytics.downtime_forecast(*_t(spark, data_dir, "state_log"))


def performance_anomalies(spark, data_dir):
    """Machine-days whose performance or scrap departs from the machine's norm."""
    return analytics.performance_anomalies(*_t(spark, data_dir, "state_log", "target_speeds"))


def machine_loss_clusters(spark, data_dir):
    """Machines grouped by loss profile with k-means."""
    return analytics.machine_loss_clusters(*_t(spark, data_dir, "state_log"))
