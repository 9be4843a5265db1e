"""Queries that store the change logs and monitor the health of the CDC feed."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally.jobs.landing import LandingStore, compact_logs
from casetally.operators.versions import is_delete
from casetally.plans import feed_health
from casetally.queries._shared import LOAD_BOUNDARIES, build_snapshot_store
from casetally.run import Run
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import scratch_path
from casetally.sources.tables import ORDER_LOG

_RECORD_KEY = ("log_name", "org_id", "record_id")


def change_log_landing(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Validate and land the four logs by tenant, and return delivered and stored row counts."""
    logs = run.logs(spark, data_dir)
    store = LandingStore(spark, scratch_path(spark, "landing"))
    store.land(logs)
    return store.receipt(logs)


def order_snapshot(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the current state of every non-deleted order."""
    orders = run.logs(spark, data_dir).live(ORDER_LOG)
    return orders.select(
        "org_id",
        "order_id",
        "created_at",
        "patient_id",
        "regimen_name",
        "date_of_service",
        "assigned_to_name",
        "uuid",
    )


def snapshot_merge(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Incrementally merge the logs into snapshot tables and return each record's state."""
    store = build_snapshot_store(spark, data_dir, run, boundaries)
    return (
        store.logs()
        .stacked()
        .select(*_RECORD_KEY, "uuid", is_delete().alias("deleted"), "writes")
    )


def log_compaction(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Write and return compacted logs, dropping versions superseded over ``retention`` ago."""
    output_dir = scratch_path(spark, "compacted")
    compact_logs(spark, run.logs(spark, data_dir), output_dir, run.now - retention)
    compacted = ChangeLogs.read(spark, output_dir).stacked()
    return compacted.select(*_RECORD_KEY, "uuid", "change_type", "ingested_at")


def orphan_records(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Find live statuses, demographics and comments that join to no live order, with the reason."""
    return feed_health.orphan_records(run.logs(spark, data_dir))


def missed_deletes(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Find records that remain live because their delete event had a wrong or missing tenant."""
    return feed_health.find_missed_deletes(run.logs(spark, data_dir))


def feed_lag_report(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Measure ingestion lag and out-of-order delivery per log and day."""
    return feed_health.compute_feed_lag(run.logs(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Detect periods when most of a log's changes arrived hours late, with affected row counts."""
    return feed_health.detect_outages(run.logs(spark, data_dir))
