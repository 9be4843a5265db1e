"""Queries that run a streaming job from a new checkpoint until it has caught up with the logs."""

from pyspark.sql import DataFrame, SparkSession

from casetally.run import Run
from casetally.sources.scratch import scratch_path
from casetally.streaming.activity import HourlyChanges, WorkSessions
from casetally.streaming.dashboard import DashboardStream
from casetally.streaming.denials import DenialAlerts, UndocumentedDenials
from casetally.streaming.job import StreamJob
from casetally.streaming.orders import AssignmentBreaches, CurrentOrders, StatusCounts


def _run_until_caught_up[Job: StreamJob](
    job_cls: type[Job], spark: SparkSession, data_dir: str, run: Run
) -> Job:
    job = job_cls(spark, scratch_path(spark, "stream"), run.settings)
    return job.catch_up(run.streams(spark, data_dir))


def refresh_stream(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Build the dashboard from the four change streams, for all dates that have cases."""
    return _run_until_caught_up(DashboardStream, spark, data_dir, run).read()


def stream_current_orders(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the current-state table of live orders and their statuses."""
    return _run_until_caught_up(CurrentOrders, spark, data_dir, run).read()


def stream_status_counts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return current order counts by tenant and status."""
    return _run_until_caught_up(StatusCounts, spark, data_dir, run).read()


def stream_hourly_changes(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Count distinct changes per log, tenant and hour for feed monitoring."""
    return _run_until_caught_up(HourlyChanges, spark, data_dir, run).read()


def stream_denial_alerts(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return one alert per order that has had a denied status or a denial comment."""
    return _run_until_caught_up(DenialAlerts, spark, data_dir, run).read()


def stream_undocumented_denials(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find denials that were not documented within a day."""
    return _run_until_caught_up(UndocumentedDenials, spark, data_dir, run).read(run.now)


def stream_assignment_breaches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find orders that were not assigned within a day."""
    return _run_until_caught_up(AssignmentBreaches, spark, data_dir, run).read(run.now)


def stream_work_sessions(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Sessionize each order's status changes and comments."""
    return _run_until_caught_up(WorkSessions, spark, data_dir, run).read()
