"""Reports on cases that were submitted more than once.

Case keys can be heavily skewed: a placeholder patient may appear on a third of all orders. Cases
are therefore aggregated to one row per day before any window over a case key, or processed with a
``Timeline``, which splits hot keys across partitions.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    inline,
    isnotnull,
    lag,
    lit,
    min_by,
    size,
    struct,
    unix_date,
    when,
)

from casetally.functions.dates import date_literal
from casetally.functions.numbers import sum_if
from casetally.functions.text import to_comma_separated
from casetally.operators.timeline import Timeline, previous, running_max
from casetally.plans.cases import ORDER, build_cases, current_orders, get_cohort_orders
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import DEMOGRAPHICS_LOG

TENANT_CASE_KEY = ["case_key", "org_id"]
CASE_DAY_KEY = [*TENANT_CASE_KEY, "report_date"]


def last_seen_date() -> Column:
    """Return a window expression for the latest prior date with the same tenant and case key."""
    prior_days_window = (
        Window.partitionBy(TENANT_CASE_KEY)
        .orderBy(unix_date("report_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return when(isnotnull("case_key"), F.max("report_date").over(prior_days_window))


def is_unique(lookback_days: Column | int) -> Column:
    """Return whether ``last_seen_date`` is null or outside the lookback window.

    This is not a distinct count: same-day duplicates do not count as repeats of each other, and
    every case with a null key is unique.
    """
    return coalesce(
        datediff("report_date", "last_seen_date") > lookback_days, lit(True)
    )


def get_case_occurrences(cases: DataFrame) -> DataFrame:
    """Count ``cases`` per tenant, case key and day, and add ``last_seen_date``."""
    daily_counts = cases.groupBy(CASE_DAY_KEY).agg(count("*").alias("cases"))
    return daily_counts.withColumn("last_seen_date", last_seen_date())


def get_lookback_keys(
    logs: ChangeLogs, day: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the distinct case keys in the lookback window, which would be repeats on ``day``."""
    days_back = datediff(date_literal(day), "report_date")
    orders = get_cohort_orders(logs, settings).where(
        days_back.between(1, settings.lookback_days)
    )
    return (
        build_cases(orders, logs)
        .where("case_key IS NOT NULL")
        .groupBy("org_id", "case_key")
        .agg(F.max("report_date").alias("last_seen_date"))
    )


def flag_unique_cases(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return every dated case with its ``last_seen_date`` and ``is_unique`` flag."""
    # A case with a null key is never a repeat, so partition those cases by order ID.
    cases = build_cases(get_cohort_orders(logs, settings), logs).selectExpr(
        *CASE_DAY_KEY,
        "order_id",
        "demographics_id",
        "IF(case_key IS NULL, order_id, NULL) AS loner"
    )
    previous_date = expr(
        "IF(before.report_date < report_date, before.report_date, NULL)"
    )
    timeline = (
        Timeline.of(
            cases,
            [*TENANT_CASE_KEY, "loner"],
            ["report_date", "order_id", "demographics_id"],
        )
        .add(before=previous("report_date"))
        .add(last_seen_date=running_max(previous_date))
    )
    return timeline.rows.select(
        "org_id",
        "order_id",
        "demographics_id",
        "report_date",
        "last_seen_date",
        is_unique(settings.lookback_days).alias("is_unique"),
    )


def compute_lookback_sensitivity(
    logs: ChangeLogs, lookbacks: Sequence[int], settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count each tenant's unique cases for each of the given lookback lengths."""
    lookback_aggs = [
        struct(
            lit(days).alias("lookback_days"),
            F.sum("cases").alias("cases"),
            sum_if(is_unique(days), "cases").alias("unique_cases"),
        )
        for days in lookbacks
    ]
    return (
        get_case_occurrences(build_cases(get_cohort_orders(logs, settings), logs))
        .groupBy("org_id")
        .agg(array(*lookback_aggs).alias("lookbacks"))
        .select("org_id", inline("lookbacks"))
        .withColumn("unique_share", col("unique_cases") / col("cases"))
    )


def _get_orders_by_case_key(
    orders: DataFrame, logs: ChangeLogs, *columns: str
) -> DataFrame:
    """Return one row per order and non-null case key, deduplicated across demographics records."""
    cases = build_cases(orders, logs).where("case_key IS NOT NULL")
    return cases.select(*ORDER, "case_key", "report_date", *columns).distinct()


def find_repeat_chains(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find chains of two or more orders for the same case with no gap longer than the lookback."""
    case_window = Window.partitionBy(TENANT_CASE_KEY).orderBy("report_date")
    chain_start_date = when(is_unique(settings.lookback_days), col("report_date"))
    return (
        _get_orders_by_case_key(get_cohort_orders(logs, settings), logs)
        .groupBy(CASE_DAY_KEY)
        .agg(count("*").alias("orders"), F.min("order_id").alias("first_order_id"))
        .withColumn("last_seen_date", lag("report_date").over(case_window))
        .withColumn("first_date", F.max(chain_start_date).over(case_window))
        .groupBy(*TENANT_CASE_KEY, "first_date")
        .agg(
            F.max("report_date").alias("last_date"),
            count("*").alias("days"),
            F.sum("orders").alias("orders"),
            min_by("first_order_id", "report_date").alias("first_order_id"),
        )
        .where("orders >= 2")
        .select(
            "org_id",
            "case_key",
            "first_date",
            "last_date",
            "days",
            "orders",
            "first_order_id",
        )
    )


def same_day_duplicates(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find same-day duplicate cases, with the earliest order and the total value of the rest."""
    orders = settings.with_price(get_cohort_orders(logs, settings))
    return (
        _get_orders_by_case_key(orders, logs, "created_at", "price_usd")
        .groupBy(CASE_DAY_KEY)
        .agg(
            count("*").alias("orders"),
            F.sum("price_usd").alias("value_usd"),
            F.min(struct("created_at", "order_id", "price_usd")).alias("kept"),
        )
        .where("orders >= 2")
        .selectExpr(
            "org_id",
            "report_date",
            "case_key",
            "orders",
            "kept.order_id AS kept_order_id",
            "value_usd - kept.price_usd AS surplus_value_usd",
        )
    )


def find_fanout_orders(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders counted more than once because they join to several live demographics records."""
    demographics_counts = logs.live(DEMOGRAPHICS_LOG).groupBy(ORDER).count()
    orders = current_orders(logs, settings).join(
        demographics_counts.where("count > 1"), ORDER, "left_semi"
    )
    return (
        build_cases(orders, logs)
        .groupBy("org_id", "order_id", "report_date")
        .agg((count("*") - 1).alias("extra_cases"), collect_set("mrn").alias("mrns"))
        .select(
            "org_id",
            "order_id",
            "report_date",
            "extra_cases",
            size("mrns").cast("long").alias("distinct_mrns"),
            to_comma_separated("mrns").alias("mrns"),
        )
    )
