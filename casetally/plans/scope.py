"""Prune the change logs to the records needed for given days, before resolving latest versions.

A raw log cannot be filtered directly by creation time or order, because a newer version may change
or omit those values. However, a record can only be in scope if at least one of its versions is. A
scan finds the keys of those records, and all of their versions are retained. The keys are held in a
bounded-size filter, so this scales to any number of keys.

Both public functions may return extra records. Callers must still filter current orders by date.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    expr,
    greatest,
    timestamp_seconds,
    trunc,
    unix_date,
)

from casetally.functions.dates import SECONDS_PER_DAY
from casetally.operators.key_filter import KeyFilter
from casetally.plans.cases import CHILD_KEY, DAY_KEY, ORDER, report_date
from casetally.settings import Rules
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import COMMENT_LOG, DEMOGRAPHICS_LOG, ORDER_LOG, Table

# First day of the UTC month in which an order was created. Optional partition column for orders.
CREATED_MONTH = "created_month"

_CHILD_LOGS = (DEMOGRAPHICS_LOG, COMMENT_LOG)


def prune_logs_to_range(
    logs: ChangeLogs, start_date: Column, end_date: Column
) -> ChangeLogs:
    """Prune the logs to orders created between two constant dates in any time zone."""
    padded_start = date_sub(start_date, 1)
    padded_end = date_add(end_date, 2)
    start_ts, end_ts = (
        timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
        for day in (greatest(padded_start, expr("DATE '-9999-01-01'")), padded_end)
    )
    orders = logs.orders
    if CREATED_MONTH in orders.columns:
        partition_filter = col(CREATED_MONTH).between(
            trunc(padded_start, "month"), padded_end
        )
        orders = logs.of_orders(ORDER_LOG, lambda df: df.where(partition_filter))
    return _prune_logs_to_orders(
        logs, orders.where(col("created_at").between(start_ts, end_ts))
    )


def prune_logs_to_days(logs: ChangeLogs, days: DataFrame, rules: Rules) -> ChangeLogs:
    """Prune the logs to the cohorts of the (tenant, date) pairs in ``days``."""
    dated_orders = rules.apply(logs.orders, report_date=report_date(rules))
    return _prune_logs_to_orders(
        logs, dated_orders.join(days, DAY_KEY, "left_semi").drop("report_date")
    )


def _prune_logs_to_orders(logs: ChangeLogs, orders: DataFrame) -> ChangeLogs:
    """Prune the logs to ``orders``. False positives retain all their versions, so are harmless."""
    order_filter = KeyFilter(orders, ORDER)
    if logs.is_snapshot:
        # A snapshot has one version per record, so its rows can be filtered directly.
        def prune_snapshot(log: Table) -> DataFrame:
            return (
                orders
                if log is ORDER_LOG
                else logs.of_orders(log, order_filter.passing)
            )

        return ChangeLogs(prune_snapshot, is_snapshot=True, is_whole=False)

    child_filter = KeyFilter(order_filter.passing(logs.stacked(_CHILD_LOGS)), CHILD_KEY)

    def prune_log(log: Table) -> DataFrame:
        return (child_filter if log in _CHILD_LOGS else order_filter).passing(logs[log])

    return ChangeLogs(prune_log, is_whole=False)
