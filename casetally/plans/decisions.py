"""First payer decision per order: turnaround time, assignee attribution and later outcomes."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from casetally.functions.dates import (
    hours_between,
    local_date,
    format_month,
    week_start,
    workdays_between,
)
from casetally.functions.text import label
from casetally.operators.skew import find_hot_keys, join_parent
from casetally.operators.timeline import Timeline, following_min, row_number, total
from casetally.operators.versions import (
    VERSION_COLUMNS,
    filter_timestamped_rows,
    first_per_key,
    is_delete,
    version,
    filter_keyed_rows,
)
from casetally.plans.cases import ORDER, current_orders, get_cohort_orders, with_status
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs


def get_first_decisions(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each order's earliest timestamped decision as ``decision`` and ``decided_at``."""
    status = label("master_auth_status")
    decisions = filter_timestamped_rows(logs.statuses).where(
        ~is_delete() & settings.lists("decided_statuses", status)
    )
    return first_per_key(decisions, ORDER, VERSION_COLUMNS).select(
        *ORDER,
        status.alias("decision"),
        timestamp_millis("source_timestamp").alias("decided_at"),
    )


def with_first_decision(
    orders: DataFrame,
    logs: ChangeLogs,
    settings: Settings = DEFAULT_SETTINGS,
    how: str = "inner",
) -> DataFrame:
    """Add the first decision and its turnaround in ``hours``. A left join keeps undecided orders."""
    joined = orders.join(get_first_decisions(logs, settings).hint("merge"), ORDER, how)
    return joined.withColumn("hours", hours_between("created_at", "decided_at"))


def compute_turnarounds(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return decided live orders, excluding negative turnarounds caused by clock skew."""
    return with_first_decision(get_cohort_orders(logs, settings), logs, settings).where(
        "hours >= 0"
    )


def compute_monthly_turnaround(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute turnaround per tenant and creation month, with the exact median and 90th percentile.

    Spark's exact percentile would hold all of a group's values in one task's memory. Instead,
    orders are ranked with a ``Timeline`` and the aggregation selects the two required ranks.
    """
    decision_date = local_date("decided_at", settings.time_zone)
    orders = compute_turnarounds(logs, settings).select(
        *ORDER,
        "hours",
        format_month("report_date").alias("month"),
        workdays_between("report_date", decision_date).alias("workdays"),
    )
    ranked = Timeline.of(orders, ["org_id", "month"], ["hours", "order_id"]).add(
        rank=row_number(), orders=total(lit(1))
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("orders") * percent, col("hours")))

    return ranked.rows.groupBy("org_id", "month").agg(
        count("*").alias("orders"),
        avg("hours").alias("mean_hours"),
        percentile(50).alias("median_hours"),
        percentile(90).alias("p90_hours"),
        avg("workdays").alias("mean_workdays"),
    )


def estimate_turnaround_quantiles(
    logs: ChangeLogs,
    percentiles: Sequence[int],
    settings: Settings = DEFAULT_SETTINGS,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate turnaround percentiles per modality across tenants, with rank error ``1 / accuracy``."""
    estimates = percentile_approx(
        "hours", [percent / 100 for percent in percentiles], accuracy
    )
    return (
        settings.with_price(compute_turnarounds(logs, settings))
        .groupBy("modality")
        .agg(count("*").alias("orders"), estimates.alias("hours"))
        .withColumn("percentile", lit(list(percentiles)))
        .select("modality", "orders", inline(arrays_zip("percentile", "hours")))
        .select("modality", "percentile", "orders", "hours")
    )


def compute_cohort_maturation(
    logs: ChangeLogs,
    ages: Sequence[int],
    as_of_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute the share of each tenant's weekly cohort decided within each of ``ages``, in days.

    An order is eligible at an age only if it had reached that age by ``as_of_date``; otherwise
    recent cohorts would look slower than older ones.
    """
    orders = with_first_decision(
        get_cohort_orders(logs, settings), logs, settings, "left"
    ).select(
        "org_id",
        week_start("report_date").alias("week"),
        datediff(lit(as_of_date), "report_date").alias("observed"),
        datediff(local_date("decided_at", settings.time_zone), "report_date").alias(
            "took"
        ),
    )

    def count_at_age(age_days: int) -> Column:
        is_eligible = col("observed") >= age_days
        return struct(
            lit(age_days).alias("age_days"),
            count_if(is_eligible).alias("eligible"),
            count_if(is_eligible & (col("took") <= age_days)).alias("decided"),
        )

    return (
        orders.groupBy("org_id", "week")
        .agg(array(*map(count_at_age, ages)).alias("ages"))
        .select("org_id", "week", inline("ages"))
        .where("eligible > 0")
        .withColumn("decided_share", try_divide("decided", "eligible"))
    )


def compute_denial_overturns(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare first decisions with current statuses, per tenant and creation month.

    The dashboard's first-pass rate uses only the current status, so denials overturned on appeal
    inflate it. ``true_first_pass`` uses the first decision instead.
    """
    first_authorized = settings.lists("authorized_statuses", "decision")
    first_denied = settings.lists("denied_statuses", "decision")
    is_overturned = first_denied & settings.lists("authorized_statuses", "status")
    is_revoked = first_authorized & settings.lists("denied_statuses", "status")
    decided_orders = with_status(
        with_first_decision(get_cohort_orders(logs, settings), logs, settings), logs
    )
    authorized_or_denied_count = col("first_authorized") + col("first_denied")
    return (
        settings.with_price(decided_orders, when(is_overturned, col("regimen_name")))
        .groupBy("org_id", format_month("report_date").alias("month"))
        .agg(
            count("*").alias("decided"),
            count_if(first_authorized).alias("first_authorized"),
            count_if(first_denied).alias("first_denied"),
            count_if(is_overturned).alias("overturned"),
            count_if(is_revoked).alias("revoked"),
            F.sum("price_usd").alias("recovered_usd"),
        )
        .withColumn(
            "true_first_pass",
            try_divide("first_authorized", authorized_or_denied_count),
        )
    )


def summarize_late_decisions(
    logs: ChangeLogs, today: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize past appointments with a late or missing decision, per tenant and appointment month.

    These scans were either postponed or performed with no assurance of payment. A decision on the
    date of service counts as on time, and cancelled orders are excluded.
    """
    past_appointments = with_status(current_orders(logs, settings), logs).where(
        (col("date_of_service") < today)
        & ~settings.lists("cancelled_statuses", "status")
    )
    is_late = local_date("decided_at", settings.time_zone) > col("date_of_service")
    is_undecided = isnull("decided_at")
    orders = with_first_decision(past_appointments, logs, settings, "left")
    return (
        settings.with_price(orders, when(is_late | is_undecided, col("regimen_name")))
        .groupBy("org_id", format_month("date_of_service").alias("month"))
        .agg(
            count("*").alias("appointments"),
            count_if(is_late).alias("decided_late"),
            count_if(is_undecided).alias("undecided"),
            F.sum("price_usd").alias("exposed_usd"),
        )
    )


def assignee_at_decision(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each live order's assignee as of its first decision, and its current assignee.

    ``assignee_then`` is null if the order's log has no live version as of the decision time.
    """
    versions = filter_keyed_rows(logs.orders).select(
        *ORDER, *VERSION_COLUMNS, "assigned_to_name"
    )
    assignee_version = version("assigned_to_name")
    version_up_to_decision = when(
        col("source_timestamp") <= unix_millis("decided_at"), assignee_version
    )
    assignee_then = when(
        isnotnull("earlier") & ~is_delete("earlier.change_type"),
        label("earlier.assigned_to_name"),
    )
    return (
        join_parent(
            versions,
            get_first_decisions(logs, settings),
            find_hot_keys(versions, ORDER),
        )
        .groupBy(*ORDER, "decision", "decided_at")
        .agg(
            F.max(assignee_version).alias("newest"),
            F.max(version_up_to_decision).alias("earlier"),
        )
        .where(~is_delete("newest.change_type"))
        .select(
            "org_id",
            "order_id",
            "decision",
            "decided_at",
            assignee_then.alias("assignee_then"),
            label("newest.assigned_to_name").alias("assignee_now"),
        )
    )


def find_resubmissions(
    logs: ChangeLogs,
    settings: Settings = DEFAULT_SETTINGS,
    max_gap: timedelta = timedelta(days=30),
) -> DataFrame:
    """Match each initially denied order to the next order for the same patient and regimen.

    Creations and denials share one timeline per patient and regimen, which avoids a self-join.
    Clock skew can put an order's creation after its own denial, so each denial looks ahead to the
    next two creations to avoid matching an order to itself.
    """
    orders = with_status(
        with_first_decision(current_orders(logs, settings), logs, settings, "left"),
        logs,
    )
    has_match_key = isnotnull("patient_id") & isnotnull("regimen_name")
    is_denied = settings.lists("denied_statuses", "decision")
    # Position 0 is the creation. It sorts before a denial with the same timestamp, so ties don't match.
    event_times = array(
        when(has_match_key, col("created_at")), when(is_denied, col("decided_at"))
    )
    partition_key = ["patient_id", "regimen_name", "org_id"]
    events = orders.select(
        *partition_key,
        "order_id",
        "status",
        posexplode(event_times).alias("is_denial", "instant"),
    ).where("instant IS NOT NULL")

    def build_creation_event(*extra_columns: str) -> Column:
        return when(
            col("is_denial") == 0,
            struct("instant", "order_id", "status", *extra_columns),
        )

    linked_events = (
        Timeline.of(events, partition_key, ["instant", "is_denial", "order_id"])
        .add(successor=following_min(build_creation_event()))
        .add(nearest=following_min(build_creation_event("successor")))
    )
    nearest = col("nearest")
    next_order = when(
        nearest["order_id"] == col("order_id"), nearest["successor"]
    ).otherwise(nearest.dropFields("successor"))
    is_within_max_gap = hours_between(
        "instant", next_order["instant"]
    ) <= max_gap / timedelta(hours=1)
    return (
        linked_events.rows.where("is_denial = 1")
        .withColumn("resubmission", when(is_within_max_gap, next_order))
        .selectExpr(
            "org_id",
            "order_id",
            "instant AS denied_at",
            "resubmission.order_id AS next_order_id",
            "resubmission.instant AS next_created_at",
            "resubmission.status AS next_status",
        )
    )
