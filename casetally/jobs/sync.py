"""Sync the summary table for a single date, a rolling window, a date range, or ad hoc requests.

The modes differ only in the dates they select. Each runs one query plan and one upsert across all
of its tenants and dates, so it reads a consistent snapshot of the logs and either succeeds or
raises. The run time is passed in, which makes reruns idempotent. Each mode returns a per-day
outcome report (see ``jobs.account``), which is lazy and only computed if it is read.
"""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from casetally.functions.dates import (
    date_literal,
    is_weekend,
    local_date,
    prior_weekday,
    rolling_start,
)
from casetally.jobs.account import WRITTEN_VALUES, publish, with_outcomes
from casetally.jobs.progress import Progress
from casetally.plans.cases import DAY_KEY
from casetally.plans.commands import explode_request_dates, with_date_range
from casetally.plans.figures import (
    build_date_spine,
    build_dashboard_rows,
    compute_metrics_for_range,
    compute_metrics_for_days,
)
from casetally.settings import DEFAULT_SETTINGS, Rules, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.summary_table import SummaryTable

SCHEDULE_BOOKMARK = "scheduled_sync"


def _sync(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    date_range: tuple[Column, Column],
    rules: Rules,
    weekends: bool = False,
    narrow: bool = True,
    cases: DataFrame | None = None,
) -> DataFrame:
    """Compute and upsert the metrics for a date range, and return the outcome report.

    Ranges skip weekends regardless of configuration. Only a single-date sync can include one.
    """
    date_filter = lit(weekends) | ~is_weekend("report_date")
    metrics_df = compute_metrics_for_range(
        logs, *date_range, rules, narrow=narrow, cases=cases
    ).where(date_filter)
    written_df = publish(build_dashboard_rows(metrics_df, lit(run_time), rules), table)
    tenants_df = rules.tenants(logs.orders)
    return with_outcomes(
        build_date_spine(tenants_df, *date_range, rules).where(date_filter),
        written_df,
        tenants_df,
        rules,
    )


def sync_date(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    report_date: date | None = None,
    rules: Rules = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute one date, defaulting to the last weekday before the run date."""
    today = local_date(lit(run_time), rules.column("time_zone"))
    day = prior_weekday(today) if report_date is None else date_literal(report_date)
    return _sync(logs, table, run_time, (day, day), rules, weekends=True)


def sync_rolling(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    days: int | None = None,
    rules: Rules = DEFAULT_SETTINGS,
) -> DataFrame:
    """Recompute the weekdays in the last ``days`` days (default: the ``rolling_days`` setting).

    The window includes the run date, whose partial data is completed by later runs.
    """
    today = local_date(lit(run_time), rules.column("time_zone"))
    window_days = rules.column("rolling_days") if days is None else lit(days)
    return _sync(
        logs, table, run_time, (rolling_start(today, window_days), today), rules
    )


def backfill(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    start: date,
    end: date | None = None,
    rules: Rules = DEFAULT_SETTINGS,
    cases: DataFrame | None = None,
) -> DataFrame:
    """Recompute the weekdays from ``start`` to ``end`` inclusive. ``end`` defaults to ``start``.

    The plan is optimized for long ranges and ranks the full logs, unless the caller has already
    done so and passes the valued ``cases``. A backfill that covers all tenants with the same
    settings records its read progress, so that an incremental refresh can resume from there.
    """
    if start is None:
        raise ValueError("a backfill needs a start date")
    end = end or start
    covers_all_tenants = logs.is_whole and isinstance(rules, Settings)
    progress = Progress.through(logs, start, end) if covers_all_tenants else None
    date_range = date_literal(start), date_literal(end)
    outcomes_df = _sync(
        logs, table, run_time, date_range, rules, narrow=logs.is_snapshot, cases=cases
    )
    if progress:
        progress.record(table)
    return outcomes_df


def run_command(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    args: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run one command (see ``plans.commands``) for every tenant in the logs.

    A malformed command raises ``ValueError`` with the rejection reason before anything is written.
    """
    request_df = table.spark.range(1).select(
        lit(list(args)).cast("array<string>").alias("args"),
        lit(run_time).alias("requested_at"),
    )
    command = with_date_range(request_df, settings).first()
    if command.rejection:
        raise ValueError(command.rejection)
    first = command.first_date
    last = command.last_date
    if command.mode == "single":
        return sync_date(logs, table, run_time, first, settings)
    if command.mode == "rolling":
        return sync_rolling(logs, table, run_time, (last - first).days + 1, settings)
    return backfill(logs, table, run_time, first, last, settings)


def run_requests(
    logs: ChangeLogs,
    table: SummaryTable,
    requests_df: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a batch of per-tenant commands in a single pass over the logs.

    A day covered by several requests is computed once and stamped with the latest request time.
    Every request after the first is reported as replacing it. The outcome report has one row per
    request and date. A request without dates gets a single row, ``no_dates`` or ``rejected`` with
    a ``reason``, and does not block the others.
    """
    request_dates_df = explode_request_dates(requests_df, settings)
    request_order = struct("requested_at", "request_id")
    days_df = (
        request_dates_df.where("state = 'ok'")
        .groupBy(DAY_KEY)
        .agg(
            F.min(request_order).alias("first_turn"),
            F.max("requested_at").alias("last_asked_at"),
        )
    )
    metrics_df = compute_metrics_for_days(logs, days_df, settings).join(
        days_df, DAY_KEY
    )
    written_df = publish(
        build_dashboard_rows(metrics_df, col("last_asked_at"), settings), table
    )
    outcome = (
        when(col("state") == "rejected", "rejected")
        .when(col("state") == "empty", "no_dates")
        .when(
            (col("outcome") == "added") & (request_order > col("first_turn")),
            "replaced",
        )
        .otherwise(col("outcome"))
    )
    requests_with_order_df = request_dates_df.drop("month_label").join(
        days_df, DAY_KEY, "left"
    )
    return with_outcomes(
        requests_with_order_df, written_df, settings.tenants(logs.orders), settings
    ).select(
        "request_id",
        "report_date",
        "org_id",
        "mode",
        outcome.alias("outcome"),
        *WRITTEN_VALUES,
        col("rejection").alias("reason"),
    )


def run_scheduled(
    logs: ChangeLogs,
    table: SummaryTable,
    day: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Run the rolling sync scheduled for ``day``, using the rows that had arrived by its run time.

    A run that is not newer than the last completed one is skipped, so a scheduler that fires twice
    or retries late cannot overwrite newer metrics with stale ones.
    """
    run_time = settings.run_time_on(day)
    last_run_time = table.bookmark(SCHEDULE_BOOKMARK)
    if last_run_time is None or last_run_time < run_time:
        sync_rolling(logs.arrived_by(run_time), table, run_time, rules=settings)
        table.advance_bookmark(SCHEDULE_BOOKMARK, run_time)


def catch_up_schedule(
    logs: ChangeLogs,
    table: SummaryTable,
    first: date,
    last: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Run the scheduled syncs from ``first`` to ``last`` inclusive, in date order.

    A failed run does not block the next. The failures are raised together at the end.
    """
    failures = []
    for offset in range((last - first).days + 1):
        day = first + timedelta(days=offset)
        try:
            run_scheduled(logs, table, day, settings)
        except Exception as error:
            error.add_note(f"in the sync scheduled for {day}")
            failures.append(error)
    if failures:
        raise ExceptionGroup("some scheduled syncs failed", failures)
