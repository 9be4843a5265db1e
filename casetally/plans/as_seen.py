"""Point-in-time views of past syncs, using only the rows ingested by each sync time."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    date_add,
    date_sub,
    exists,
    explode,
    get,
    lit,
    struct,
)

from casetally.functions import ColumnOrName
from casetally.functions.dates import (
    date_literal,
    is_weekend,
    local_to_timestamp,
    next_run_date,
)
from casetally.functions.numbers import sums
from casetally.functions.text import label, or_empty
from casetally.operators.versions import is_delete, with_superseded_at
from casetally.plans.cases import (
    CHILD_KEY,
    DAY_KEY,
    ORDER,
    get_cohort_orders,
    report_date,
    with_status_flags,
)
from casetally.plans.figures import (
    COUNT_COLUMNS,
    USD_COLUMNS,
    compute_metrics_for_range,
)
from casetally.plans.workload import outcome_count_aggs
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs


def _get_synced_versions(
    change_log: DataFrame,
    key_cols: list[str],
    settings: Settings,
    *payload_cols: ColumnOrName
) -> DataFrame:
    """Return non-delete versions that were current at a daily sync, with the date span ``seen``.

    At most one version per record and day is kept, regardless of update frequency, so one pass
    over the log covers all syncs and frequently updated records do not skew downstream joins.
    """
    sync_span = struct(
        next_run_date("ingested_at", settings.sync_time, settings.time_zone).alias(
            "since"
        ),
        next_run_date("superseded_at", settings.sync_time, settings.time_zone).alias(
            "until"
        ),
    )
    versions = with_superseded_at(change_log, key_cols, *payload_cols).where(
        ~is_delete()
    )
    return versions.withColumn("seen", sync_span).where(
        "seen.until IS NULL OR seen.since < seen.until"
    )


def _span_contains(span: Column, run_date: Column) -> Column:
    return (span["since"] <= run_date) & coalesce(run_date < span["until"], lit(True))


def _build_status_spans(logs: ChangeLogs, settings: Settings) -> DataFrame:
    """Return one row per order, with its status history across daily syncs in ``statuses``."""
    versions = _get_synced_versions(
        logs.statuses, ORDER, settings, "master_auth_status"
    )
    span = struct("seen", label("master_auth_status").alias("status"))
    return versions.groupBy(ORDER).agg(collect_list(span).alias("statuses"))


def _status_as_of(run_date: Column) -> Column:
    matching_spans = F.filter(
        "statuses", lambda span: _span_contains(span["seen"], run_date)
    )
    return or_empty(get(matching_spans, 0)["status"])


def next_morning_summary(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize each day's cohort and outcomes as of the next morning's sync.

    An order whose creation time was later corrected may be counted on several dates.
    """
    run_date = date_add("report_date", 1)
    created_date = report_date(settings).alias("report_date")
    orders = _get_synced_versions(logs.orders, ORDER, settings, created_date)
    # The number of distinct spans per order is bounded by the date range, not the comment count.
    denial_spans = (
        _get_synced_versions(
            logs.comments, CHILD_KEY, settings, "order_id", "comment_type"
        )
        .where(settings.lists("denial_comment_types", label("comment_type")))
        .groupBy(ORDER)
        .agg(collect_set("seen").alias("denial_spans"))
    )
    cohorts = (
        orders.where(_span_contains(col("seen"), run_date))
        .join(_build_status_spans(logs, settings).hint("merge"), ORDER, "left")
        .join(denial_spans.hint("merge"), ORDER, "left")
        .withColumn("status", _status_as_of(run_date))
    )
    has_denial_comment = exists(
        "denial_spans", lambda span: _span_contains(span, run_date)
    )
    return (
        with_status_flags(cohorts, settings)
        .withColumn("is_denial", col("is_denied") | has_denial_comment)
        .groupBy(DAY_KEY)
        .agg(*outcome_count_aggs())
    )


def stale_orders(logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Return orders whose status changed after the last rolling sync of their report date.

    The dashboard shows ``frozen_status`` for these orders until that date is backfilled.
    """
    last_run_date = date_add("report_date", settings.rolling_days - 1)
    return (
        get_cohort_orders(logs, settings)
        .where(~is_weekend("report_date"))
        .join(_build_status_spans(logs, settings).hint("merge"), ORDER)
        .select(
            "org_id",
            "order_id",
            "report_date",
            local_to_timestamp(
                last_run_date, settings.sync_time, settings.time_zone
            ).alias("frozen_at"),
            _status_as_of(last_run_date).alias("frozen_status"),
            _status_as_of(date_literal(date.max)).alias("current_status"),
        )
        .where("frozen_status != current_status")
    )


def compute_window_sensitivity(
    logs: ChangeLogs,
    window_lengths: Sequence[int],
    today: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the share of orders that each rolling window length would leave stale.

    For each length, an order is counted only once its report date has left the window.
    """
    current_status = _status_as_of(date_literal(date.max))
    last_run_date = date_add("report_date", col("rolling_days") - 1)
    return (
        get_cohort_orders(logs, settings)
        .where(~is_weekend("report_date"))
        .join(_build_status_spans(logs, settings).hint("merge"), ORDER, "left")
        .withColumn("current_status", current_status)
        .withColumn("rolling_days", explode(lit(list(window_lengths))))
        .where(last_run_date < today)
        .groupBy("org_id", "rolling_days")
        .agg(
            count("*").alias("frozen_orders"),
            count_if(_status_as_of(last_run_date) != col("current_status")).alias(
                "stale_orders"
            ),
        )
        .withColumn("stale_share", col("stale_orders") / col("frozen_orders"))
    )


def compute_restatements(
    logs: ChangeLogs,
    old_sync_at: datetime,
    new_sync_at: datetime,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return count and USD metrics that changed between two syncs, for dates before the first."""
    start_date = date_literal(date.min)
    end_date = date_sub(lit(settings.date_of(old_sync_at)), 1)

    def get_metrics_as_of(as_of: datetime, value_col: str) -> DataFrame:
        metrics = compute_metrics_for_range(
            logs.arrived_by(as_of), start_date, end_date, settings
        )
        return metrics.unpivot(
            DAY_KEY, [*COUNT_COLUMNS, *USD_COLUMNS], "metric", value_col
        )

    return (
        get_metrics_as_of(old_sync_at, "old_value")
        .unionByName(
            get_metrics_as_of(new_sync_at, "new_value"), allowMissingColumns=True
        )
        .fillna(0)
        .groupBy(*DAY_KEY, "metric")
        .agg(*sums("old_value", "new_value"))
        .withColumn("delta", col("new_value") - col("old_value"))
        .where("delta != 0")
    )
