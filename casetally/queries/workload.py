"""Tabs, worklists and alerts for the staff who process orders."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.dates import format_month
from casetally.jobs.alerts import AlertOutbox, build_alert_schedule
from casetally.plans import intake, workload
from casetally.queries._shared import load_tenant_settings, write_rejected_rows
from casetally.run import Run
from casetally.sources.files import Location
from casetally.sources.scratch import scratch_path
from casetally.sources.tables import overwrite_month_partitions


def assignee_daily_tab(
    spark: SparkSession, data_dir: str, run: Run = Run(), path: str | None = None
) -> DataFrame:
    """Write the tab of daily orders, outcomes and dollars per assignee, partitioned by month."""
    summary = workload.summarize_assignee_days(run.logs(spark, data_dir))
    with_month = summary.withColumn("month", format_month("report_date"))
    return overwrite_month_partitions(
        with_month, path or scratch_path(spark, "assignees")
    ).drop("month")


def non_allotted_worklist(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List patients with unassigned orders, ranked by appointment urgency."""
    return workload.build_unassigned_worklist(
        run.logs(spark, data_dir), run.today, run.settings
    )


def open_orders_alert(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Build the morning alert of open orders by age, with their outstanding dollar value."""
    return workload.open_orders(
        run.logs(spark, data_dir), run.morning_alert, run.settings
    )


def service_date_coverage(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Build the morning alert of how many appointments in the next two weeks are cleared."""
    logs = run.logs(spark, data_dir)
    return workload.compute_service_date_coverage(logs, run.morning_alert, run.settings)


def unworked_orders_alert(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Build the evening alert of orders that have not been worked on."""
    return workload.find_unworked_orders(
        run.logs(spark, data_dir), run.evening_alert, run.settings
    )


def scheduled_alerts(
    spark: SparkSession, data_dir: str, run: Run = Run(), days: int = 7
) -> DataFrame:
    """Write the last ``days`` days of scheduled alerts to an outbox, using per-tenant settings."""
    _, end_date = run.finished_days
    schedule = build_alert_schedule(
        end_date - timedelta(days=days - 1), end_date, run.settings
    )
    outbox = AlertOutbox(spark, scratch_path(spark, "outbox"))
    tenant_settings = load_tenant_settings(spark, data_dir, run)
    write_rejected_rows(
        Location(spark, outbox.path), "tenants_not_run", tenant_settings.problems()
    )
    outbox.fire(run.logs(spark, data_dir), schedule, tenant_settings)
    return outbox.read()


def holiday_skip_calendar(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Build each tenant's calendar of workdays, weekends and inferred holidays."""
    return intake.build_workday_calendar(
        run.logs(spark, data_dir), *run.days, run.settings
    )


def intake_anomalies(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Detect weekday intake spikes and drops against each tenant's trailing four-week baseline."""
    start_date, end_date = run.finished_days
    logs = run.logs(spark, data_dir)
    return intake.detect_intake_anomalies(
        logs, start_date + timedelta(weeks=4), end_date, run.settings
    )
