"""Daily order intake per tenant, and the publish decisions, holidays and anomalies derived from it."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    lit,
    sort_array,
    transform,
    when,
)

from casetally.functions.dates import is_weekend
from casetally.functions.numbers import sums
from casetally.plans.cases import DAY_KEY, get_cohort_orders
from casetally.plans.figures import build_date_spine, publish_decision, with_empty_days
from casetally.settings import DEFAULT_SETTINGS, Rules
from casetally.sources.logs import ChangeLogs


def compute_daily_intake(
    logs: ChangeLogs, start_date: date, end_date: date, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the ``orders`` and ``allotted_orders`` created per tenant on every day in a range."""
    orders = (
        get_cohort_orders(logs, rules)
        .where(col("report_date").between(start_date, end_date))
        .selectExpr(*DAY_KEY, "1 AS orders", "INT(allotted) AS allotted_orders")
    )
    date_spine = build_date_spine(
        rules.tenants(logs.orders), lit(start_date), lit(end_date)
    )
    return (
        with_empty_days(orders, date_spine)
        .groupBy(DAY_KEY)
        .agg(*sums("orders", "allotted_orders"))
    )


def build_publish_calendar(
    logs: ChangeLogs, start_date: date, end_date: date, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Return, per tenant and day, whether a single-date sync would publish it, or the skip reason."""
    daily_intake = compute_daily_intake(logs, start_date, end_date, rules).select(
        *DAY_KEY, "orders"
    )
    return rules.apply(daily_intake, decision=publish_decision(col("orders"), rules))


def build_workday_calendar(
    logs: ChangeLogs, start_date: date, end_date: date, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Build each tenant's workday calendar, with the ``prior_workday`` that a sync should report.

    There is no list of tenant holidays, so a weekday with no assigned orders is treated as a
    holiday.
    """
    day_type = (
        when(is_weekend("report_date"), "weekend")
        .when(col("allotted_orders") == 0, "holiday")
        .otherwise("workday")
    )
    prior_days_window = (
        Window.partitionBy("org_id")
        .orderBy("report_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    workday = when(col("day_type") == "workday", col("report_date"))
    return (
        compute_daily_intake(logs, start_date, end_date, rules)
        .withColumn("day_type", day_type)
        .withColumn("prior_workday", F.max(workday).over(prior_days_window))
    )


def _median(values: Column, size: int) -> Column:
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def detect_intake_anomalies(
    logs: ChangeLogs,
    start_date: date,
    end_date: date,
    rules: Rules = DEFAULT_SETTINGS,
    baseline_weeks: int = 4,
    mad_multiplier: float = 5,
    min_deviation: int = 5,
) -> DataFrame:
    """Flag each weekday's intake as a ``spike``, a ``drop`` or ``normal``.

    Each day is compared with the weekdays of the preceding ``baseline_weeks``, using their median
    and median absolute deviation (MAD) so that an earlier spike does not mask the next. The
    deviation must exceed both ``mad_multiplier`` times the MAD and ``min_deviation``, which avoids
    false positives for low-volume tenants.
    """
    window_size = 5 * baseline_weeks
    baseline_window = (
        Window.partitionBy("org_id")
        .orderBy("report_date")
        .rowsBetween(-window_size, -1)
    )
    abs_deviations = transform(
        "recent", lambda order_count: F.abs(order_count - col("baseline"))
    )
    deviation = col("orders") - col("baseline")
    threshold = greatest(lit(min_deviation), col("spread") * mad_multiplier)
    flag = (
        when(deviation > threshold, "spike")
        .when(-deviation > threshold, "drop")
        .otherwise("normal")
    )
    return (
        compute_daily_intake(
            logs, start_date - timedelta(weeks=baseline_weeks), end_date, rules
        )
        .where(~is_weekend("report_date"))
        .withColumn("recent", collect_list("orders").over(baseline_window))
        .where(col("report_date") >= start_date)
        .withColumn("baseline", _median(col("recent"), window_size))
        .withColumn("spread", _median(abs_deviations, window_size))
        .select(*DAY_KEY, "orders", "baseline", "spread", flag.alias("flag"))
    )
