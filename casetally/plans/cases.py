"""Current order state and the cases derived from it.

Every step preserves the order log snapshot's partitioning and sort order on ``ORDER``, so orders
are shuffled only once across chained steps. The joins use sort-merge hints for that reason, and
because all join inputs grow with the data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, when

from casetally.functions.dates import local_date
from casetally.functions.text import case_key, label, or_empty
from casetally.operators.skew import fan_out, find_hot_keys
from casetally.settings import DEFAULT_SETTINGS, Rules
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import (
    COMMENT_LOG,
    DEMOGRAPHICS_LOG,
    ORDER_LOG,
    STATUS_LOG,
)

ORDER = ["order_id", "org_id"]
# Demographics and comments have their own keys, and a new version may reference a different order.
CHILD_KEY = ["id", "org_id"]
DAY_KEY = ["org_id", "report_date"]


def report_date(rules: Rules = DEFAULT_SETTINGS) -> Column:
    """Return an order's cohort date, which is its local creation date."""
    return local_date("created_at", rules.column("time_zone"))


def current_orders(logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS) -> DataFrame:
    """Return live orders with their local creation date, assignee label and assignment flag."""
    assignee = label("assigned_to_name")
    return rules.apply(
        logs.live(ORDER_LOG),
        report_date=report_date(rules),
        assignee=assignee,
        allotted=~rules.lists("unassigned_labels", assignee),
    )


def get_cohort_orders(logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS) -> DataFrame:
    """Return live orders that have a creation time and therefore belong to a daily cohort."""
    return current_orders(logs, rules).where("created_at IS NOT NULL")


def with_status(orders: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Add ``status``: the label of the order's live status, or an empty string if it has none."""
    statuses = logs.live(STATUS_LOG).select(
        *ORDER, label("master_auth_status").alias("status")
    )
    joined = orders.join(statuses.hint("merge"), ORDER, "left")
    return joined.withColumn("status", or_empty("status"))


def with_status_flags(orders: DataFrame, rules: Rules = DEFAULT_SETTINGS) -> DataFrame:
    """Add a membership flag per status list. A ``status`` may be in several lists or none."""
    return rules.apply(
        orders,
        is_authorized=rules.lists("authorized_statuses", "status"),
        is_nar=rules.lists("nar_statuses", "status"),
        is_pending=rules.lists("pending_statuses", "status"),
        is_denied=rules.lists("denied_statuses", "status"),
    )


def get_current_comments(
    logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Return live comments, with ``is_denial_comment`` based on the current comment type."""
    is_denial = rules.lists("denial_comment_types", label("comment_type"))
    return rules.apply(logs.live(COMMENT_LOG), is_denial_comment=is_denial)


def count_denial_comments(
    logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Count live denial comments per order, omitting orders that have none."""
    return (
        get_current_comments(logs, rules)
        .where("is_denial_comment AND order_id IS NOT NULL")
        .groupBy(ORDER)
        .agg(count("*").alias("denial_comments"))
    )


def with_outcome(
    orders: DataFrame, logs: ChangeLogs, rules: Rules = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the status, its flags, ``denial_comments``, ``is_denial`` and ``outcome``.

    Count and USD metrics treat denials differently. Counts use ``is_denial``, which is true for a
    denied status or any denial comment, so an order authorized on appeal counts as both authorized
    and a denial. USD metrics use ``outcome``, which is the first of ``auth``, ``nar`` and
    ``denial`` that applies, or null while the order is unresolved.
    """
    is_denial = col("is_denied") | isnotnull("denial_comments")
    outcome = (
        when(col("is_authorized"), "auth")
        .when(col("is_nar"), "nar")
        .when(is_denial, "denial")
    )
    return (
        with_status_flags(with_status(orders, logs), rules)
        .join(count_denial_comments(logs, rules).hint("merge"), ORDER, "left")
        .withColumns(
            {
                "is_denial": is_denial,
                "outcome": outcome,
                "denial_comments": coalesce("denial_comments", lit(0)),
            }
        )
    )


def build_cases(orders: DataFrame, logs: ChangeLogs) -> DataFrame:
    """Build one case per order and live demographics record, or one case if the order has none.

    The demographics ``mrn`` takes precedence over the order's. An order with several records
    produces several cases, but its USD value counts only once, on the case marked ``is_primary``.
    """
    demographics = (
        logs.live(DEMOGRAPHICS_LOG)
        .where("order_id IS NOT NULL")
        .selectExpr(*ORDER, "id AS demographics_id", "patient_id AS chart_mrn")
    )
    hot_keys = find_hot_keys(logs.demographics.dropna(subset=ORDER), ORDER)
    mrn = coalesce("chart_mrn", "patient_id")
    return fan_out(orders, demographics, hot_keys, "demographics_id").withColumns(
        {"mrn": mrn, "case_key": case_key("regimen_name", mrn, "date_of_service")}
    )
