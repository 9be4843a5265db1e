"""Queries for the daily dashboard, its sync jobs, and the reports derived from its metrics."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally.jobs import sync
from casetally.jobs.incremental import refresh_changed
from casetally.plans import as_seen, commands, trends
from casetally.plans.figures import USD_COLUMNS, compute_metrics_for_range
from casetally.queries._shared import (
    LOAD_BOUNDARIES,
    load_tenant_settings,
    write_rejected_rows,
    import_summary_table,
    build_snapshot_store,
    create_summary_table,
    compute_backfill_rows,
)
from casetally.run import Run
from casetally.sources.summary_table import SUMMARY_COLUMNS
from casetally.sources.tables import SYNC_REQUESTS

_STORAGE_ONLY_COLUMNS = (*USD_COLUMNS, "last_updated", "month_label")


def daily_summary(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute intake, allotment and outcome metrics per tenant and day, including empty days."""
    metrics = compute_metrics_for_range(
        run.logs(spark, data_dir), *run.span, run.settings, every_day=True
    )
    return metrics.select(
        [name for name in SUMMARY_COLUMNS if name not in _STORAGE_ONLY_COLUMNS]
    )


def backfill(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Backfill the summary table for the weekdays in the reporting period."""
    table = create_summary_table(spark)
    sync.backfill(run.logs(spark, data_dir), table, run.now, *run.days, run.settings)
    return table.read()


def refresh_date(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    report_date: date | None = None,
) -> DataFrame:
    """Sync one date (the prior weekday by default) into the imported summary table."""
    table = import_summary_table(spark, data_dir, run)
    sync.sync_date(run.logs(spark, data_dir), table, run.now, report_date, run.settings)
    return table.read()


def refresh_rolling(
    spark: SparkSession, data_dir: str, run: Run = Run(), days: int | None = None
) -> DataFrame:
    """Refresh the rolling window of the imported summary table with current outcomes."""
    table = import_summary_table(spark, data_dir, run)
    sync.sync_rolling(run.logs(spark, data_dir), table, run.now, days, run.settings)
    return table.read()


def refresh_from_snapshots(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    days: int | None = None,
    boundaries: Sequence[datetime] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Merge the logs into snapshot tables, then run the rolling sync from the snapshots only."""
    snapshot_store = build_snapshot_store(spark, data_dir, run, boundaries)
    table = import_summary_table(spark, data_dir, run)
    sync.sync_rolling(snapshot_store.logs(), table, run.now, days, run.settings)
    return table.read()


def sync_calendar(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Expand each sync request into its report dates, flagging rejected and empty requests."""
    dates = commands.explode_request_dates(
        run.table(SYNC_REQUESTS, spark, data_dir), run.settings
    )
    return dates.select(
        "request_id", "report_date", "org_id", "mode", "state", "month_label"
    )


def sync_entry_point(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Run all sync requests against one table and write out rejected requests with a reason."""
    table = create_summary_table(spark)
    requests = run.table(SYNC_REQUESTS, spark, data_dir)
    run_report = sync.run_requests(
        run.logs(spark, data_dir), table, requests, run.settings
    )
    write_rejected_rows(
        table.location, "rejected_requests", run_report.where("reason IS NOT NULL")
    )
    return table.read()


def sync_run_report(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Run all sync requests and report the days each one wrote or skipped, with reasons."""
    requests = run.table(SYNC_REQUESTS, spark, data_dir)
    return sync.run_requests(
        run.logs(spark, data_dir), create_summary_table(spark), requests, run.settings
    )


def scheduled_resync(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    days_ago: tuple[int, int] = (5, 3),
) -> DataFrame:
    """Replay several days of scheduled syncs, each using only rows ingested by its run time."""
    table = create_summary_table(spark)
    start_date, end_date = (run.today - timedelta(days=days) for days in days_ago)
    sync.catch_up_schedule(
        run.logs(spark, data_dir), table, start_date, end_date, run.settings
    )
    return table.read()


def configured_resync(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Run one rolling sync for all configured tenants, with per-tenant settings and rate cards."""
    table = create_summary_table(spark)
    tenant_settings = load_tenant_settings(spark, data_dir, run)
    write_rejected_rows(table.location, "tenants_not_run", tenant_settings.problems())
    sync.sync_rolling(run.logs(spark, data_dir), table, run.now, rules=tenant_settings)
    return table.read()


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    backfill_age: timedelta = timedelta(days=3),
) -> DataFrame:
    """Backfill the table as of ``backfill_age`` ago, then refresh only what has changed since."""
    table = create_summary_table(spark)
    logs = run.logs(spark, data_dir)
    backfill_time = run.now - backfill_age
    sync.backfill(
        logs.arrived_by(backfill_time), table, backfill_time, *run.days, run.settings
    )
    refresh_changed(logs, table, run.now, *run.days, run.settings)
    return table.read()


def monthly_rollup(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Roll up published daily rows by tenant and month, with tenant subtotals and a grand total."""
    return trends.compute_monthly_rollup(compute_backfill_rows(spark, data_dir, run))


def trailing_trends(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute each tenant's trailing weekly intake, 30-day first-pass rate and rank."""
    return trends.compute_trailing_trends(daily_summary(spark, data_dir, run))


def next_morning_summary(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarize each daily cohort as of the next morning's sync."""
    return as_seen.next_morning_summary(run.logs(spark, data_dir), run.settings)


def restatement_diff(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    apart: timedelta = timedelta(weeks=1),
) -> DataFrame:
    """Return the metrics that changed between two syncs, with their deltas."""
    return as_seen.compute_restatements(
        run.logs(spark, data_dir), run.now - apart, run.now, run.settings
    )


def stale_cohort_orders(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find orders whose status changed too late for the rolling sync to pick it up."""
    return as_seen.stale_orders(run.logs(spark, data_dir), run.settings)


def rolling_window_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    windows: Sequence[int] = (7, 14, 30, 45, 60),
) -> DataFrame:
    """Count the orders that each rolling window size would leave with a stale status."""
    return as_seen.compute_window_sensitivity(
        run.logs(spark, data_dir), windows, run.today, run.settings
    )
