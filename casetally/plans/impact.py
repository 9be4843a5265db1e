"""Impact analysis: find the dashboard days that a set of changes can affect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, date_add, explode, when

from casetally.functions.dates import weekdays_between
from casetally.plans.cases import DAY_KEY, ORDER, report_date
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import STACKED_RECORD_KEY, ChangeLogs
from casetally.sources.scratch import broadcast_if_small
from casetally.sources.tables import (
    COMMENT_LOG,
    DEMOGRAPHICS_LOG,
    ORDER_LOG,
    STATUS_LOG,
)


def expand_to_dependent_days(
    changed_days: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the weekdays to recompute, given rows of ``org_id``, ``report_date`` and ``cases_moved``.

    An outcome change affects only its own day. If cases were added, removed or rekeyed, unique case
    counts can also change on days whose lookback window includes that day.
    """
    day = col("report_date")
    lookahead_days = when(col("cases_moved"), max(settings.lookback_days, 0)).otherwise(
        0
    )
    affected_date = explode(weekdays_between(day, date_add(day, lookahead_days)))
    return (
        changed_days.groupBy(DAY_KEY)
        .agg(bool_or("cases_moved").alias("cases_moved"))
        .select("org_id", affected_date.alias("report_date"))
        .distinct()
    )


def find_affected_days(
    logs: ChangeLogs, new_changes: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the tenants and weekdays whose metrics may differ now that ``logs`` include ``new_changes``.

    Changes often lack the previous values: a delete may carry only its key, and a moved comment
    references only its new order. Every order that a changed record has ever referenced therefore
    counts as affected, as does every date that order has ever had. As long as the changes are small
    enough to broadcast, the logs are scanned for these without a shuffle.
    """
    logs.require_history()
    record_key = list(STACKED_RECORD_KEY)
    child_logs = [DEMOGRAPHICS_LOG, COMMENT_LOG]
    changed_child_keys = broadcast_if_small(
        new_changes.stacked(child_logs).select(record_key).distinct()
    )
    referenced_orders = (
        logs.stacked(child_logs)
        .select(*record_key, "order_id")
        .distinct()
        .join(changed_child_keys, record_key, "left_semi")
    )
    affects_case_keys = col("log_name").isin(ORDER_LOG.name, DEMOGRAPHICS_LOG.name)
    orders = broadcast_if_small(
        new_changes.stacked([ORDER_LOG, STATUS_LOG])
        .select(referenced_orders.columns)
        .union(referenced_orders)
        .groupBy(ORDER)
        .agg(bool_or(affects_case_keys).alias("cases_moved"))
    )
    order_dates = logs.orders.select(
        *ORDER, report_date(settings).alias("report_date")
    ).distinct()
    # Spark pushes a broadcast semi-join down below the distinct, which it never does for
    # an inner join.
    return expand_to_dependent_days(
        order_dates.join(orders, ORDER, "left_semi").join(orders, ORDER), settings
    )
