"""Workload reports: the assignee tab, worklists and daily alerts."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    floor,
    isnotnull,
    isnull,
    lit,
    when,
)

from casetally.functions.dates import hours_between, local_date
from casetally.operators.timeline import Timeline, row_number
from casetally.plans.cases import (
    DAY_KEY,
    ORDER,
    build_cases,
    get_current_comments,
    current_orders,
    get_cohort_orders,
    with_outcome,
    with_status,
)
from casetally.settings import DEFAULT_SETTINGS, Rules, Settings
from casetally.sources.logs import ChangeLogs

# Age bands for the open-orders alert, keyed by inclusive lower bound in days.
AGE_BANDS = {0: "0-2", 3: "3-7", 8: "8-30", 31: "31+"}
COVERAGE_DAYS = 14


def outcome_count_aggs() -> list[Column]:
    """Return aggregates counting orders in total and per outcome. Outcomes may overlap."""
    return [
        count("*").alias("orders"),
        count_if("is_authorized").alias("authorized"),
        count_if("is_nar").alias("nar"),
        count_if("is_pending").alias("pending"),
        count_if("is_denial").alias("denials"),
    ]


def summarize_assignee_days(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Total orders, outcomes and resolved value by assignee and creation date, excluding bots."""
    has_human_assignee = col("allotted") & ~settings.lists(
        "excluded_assignees", "assignee"
    )
    orders = with_outcome(
        get_cohort_orders(logs, settings).where(has_human_assignee), logs, settings
    )
    return (
        settings.with_price(orders, when(isnotnull("outcome"), col("regimen_name")))
        .groupBy(*DAY_KEY, "assignee")
        .agg(*outcome_count_aggs(), F.sum("price_usd").alias("resolved_value_usd"))
    )


def build_unassigned_worklist(
    logs: ChangeLogs, today: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """List each tenant's patients with unassigned orders, ranked by next service date."""
    upcoming_date = when(col("date_of_service") >= today, col("date_of_service"))
    patients = (
        build_cases(current_orders(logs, settings).where("NOT allotted"), logs)
        .where("mrn IS NOT NULL")
        .groupBy("org_id", "mrn")
        .agg(
            count_distinct("order_id").alias("orders"),
            F.min("report_date").alias("first_report_date"),
            F.min(upcoming_date).alias("next_service_date"),
        )
        .withColumn("can_wait", isnull("next_service_date"))
    )
    worklist = Timeline.of(
        patients, ["org_id"], ["can_wait", "next_service_date", "mrn"]
    )
    return worklist.add(position=row_number()).rows.drop("can_wait")


def is_covered(rules: Rules) -> Column:
    """Return whether ``status`` is an authorized or NAR status, so the scan can proceed."""
    return rules.lists("authorized_statuses", "status") | rules.lists(
        "nar_statuses", "status"
    )


def is_open(now: Column, rules: Rules) -> Column:
    """Return whether the order was created by ``now`` and is not covered, denied or cancelled."""
    is_denied_or_cancelled = rules.lists("denied_statuses", "status") | rules.lists(
        "cancelled_statuses", "status"
    )
    return (col("created_at") <= now) & ~is_covered(rules) & ~is_denied_or_cancelled


def has_initial_status(now: Column, rules: Rules) -> Column:
    """Return whether the order was created by ``now`` and still has an unworked status."""
    return (col("created_at") <= now) & rules.lists("unworked_statuses", "status")


def is_upcoming(now: Column, rules: Rules, days: int = COVERAGE_DAYS) -> Column:
    """Return whether the order is not cancelled and is scheduled within ``days``, counting today."""
    days_until_service = datediff(
        "date_of_service", local_date(now, rules.column("time_zone"))
    )
    return days_until_service.between(0, days - 1) & ~rules.lists(
        "cancelled_statuses", "status"
    )


def _get_orders_as_of(
    logs: ChangeLogs, as_of: datetime, settings: Settings
) -> DataFrame:
    logs_as_of = logs.arrived_by(as_of)
    return with_status(current_orders(logs_as_of, settings), logs_as_of)


def open_orders(
    logs: ChangeLogs, alert_time: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize orders that are neither decided nor cancelled, by tenant and age band."""
    orders = _get_orders_as_of(logs, alert_time, settings).where(
        is_open(lit(alert_time), settings)
    )
    age_days = datediff(lit(settings.date_of(alert_time)), "report_date")
    band = coalesce(
        *(
            when(age_days >= min_days, name)
            for min_days, name in reversed(AGE_BANDS.items())
        )
    )
    return (
        settings.with_price(orders)
        .groupBy("org_id", band.alias("age_band"))
        .agg(
            count("*").alias("open_orders"),
            count_if(~col("allotted")).alias("unassigned"),
            F.sum("price_usd").alias("value_usd"),
            F.min("created_at").alias("oldest_created_at"),
        )
    )


def find_unworked_orders(
    logs: ChangeLogs, alert_time: datetime, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find orders still in their initial status with no comments, whether assigned or not."""
    commented_orders = (
        get_current_comments(logs.arrived_by(alert_time), settings)
        .select(ORDER)
        .distinct()
    )
    return (
        _get_orders_as_of(logs, alert_time, settings)
        .where(has_initial_status(lit(alert_time), settings))
        .join(commented_orders.hint("merge"), ORDER, "left_anti")
        .select(
            "org_id",
            "order_id",
            when(col("allotted"), col("assignee")).alias("assignee"),
            "date_of_service",
            floor(hours_between("created_at", lit(alert_time))).alias("hours_waiting"),
        )
    )


def compute_service_date_coverage(
    logs: ChangeLogs,
    alert_time: datetime,
    settings: Settings = DEFAULT_SETTINGS,
    days: int = COVERAGE_DAYS,
) -> DataFrame:
    """Compute the covered share of orders and value at risk by tenant and upcoming service date."""
    upcoming_filter = is_upcoming(lit(alert_time), settings, days)
    appointments = _get_orders_as_of(logs, alert_time, settings).where(upcoming_filter)
    covered = is_covered(settings)
    return (
        settings.with_price(appointments, when(~covered, col("regimen_name")))
        .groupBy("org_id", "date_of_service")
        .agg(
            count("*").alias("orders"),
            count_if(covered).alias("covered"),
            (count_if(covered) / count("*")).alias("covered_share"),
            F.sum("price_usd").alias("at_risk_usd"),
        )
    )
