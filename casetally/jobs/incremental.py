"""Incrementally recompute only the days affected by newly ingested changes.

The rolling sync recomputes recent days whether or not they changed, and misses changes to older
ones. This job refreshes the affected days regardless of their age.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from casetally.functions.dates import date_literal, is_weekend
from casetally.jobs.progress import Progress
from casetally.plans.figures import (
    build_date_spine,
    build_dashboard_rows,
    compute_metrics_for_days,
    build_weekday_rows,
)
from casetally.plans.impact import find_affected_days
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.summary_table import SummaryTable
from casetally.sources.tables import Table


def refresh_changed(
    logs: ChangeLogs,
    table: SummaryTable,
    run_time: datetime,
    start: date,
    end: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> None:
    """Apply new changes to the days ``start`` to ``end``, or backfill if there is no checkpoint.

    Only rows whose metrics change get the new ``run_time``. The range may differ between runs:
    days outside the checkpoint's range are computed whether or not anything changed. Rows ingested
    exactly at the high-water mark are reprocessed, in case the previous run saw only some of them.
    """
    checkpoint = Progress.best_for(table, start, end)
    next_checkpoint = Progress.through(logs, start, end)
    first = date_literal(start)
    last = date_literal(end)
    now = lit(run_time)
    if checkpoint is None:
        dashboard_df = build_weekday_rows(logs, first, last, now, settings)
    else:
        report_date = col("report_date")
        days_df = find_affected_days(
            logs, _filter_unapplied_changes(logs, checkpoint), settings
        )
        if start < checkpoint.first or checkpoint.last < end:
            is_covered = report_date.between(
                date_literal(checkpoint.first), date_literal(checkpoint.last)
            )
            date_spine_df = build_date_spine(settings.tenants(logs.orders), first, last)
            days_df = days_df.unionByName(
                date_spine_df.where(~is_covered & ~is_weekend(report_date))
            ).distinct()
        metrics_df = compute_metrics_for_days(
            logs, days_df.where(report_date.between(first, last)), settings
        )
        dashboard_df = build_dashboard_rows(metrics_df, now, settings)
    table.upsert(dashboard_df, only_changed=True)
    if logs.is_whole:
        next_checkpoint.record(table)


def _filter_unapplied_changes(logs: ChangeLogs, checkpoint: Progress) -> ChangeLogs:
    def filter_log(log: Table) -> DataFrame:
        high_water_mark = checkpoint.applied.get(log.name)
        return (
            logs[log].where(col("ingested_at") >= high_water_mark)
            if high_water_mark
            else logs[log]
        )

    return ChangeLogs(filter_log, is_whole=False)
