"""Record change history, derived from all versions in the logs rather than only the latest."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from casetally.functions.dates import hours_between, local_date
from casetally.functions.numbers import sums
from casetally.functions.text import label
from casetally.operators.absorption import compute_absorption_probabilities
from casetally.operators.timeline import (
    following,
    previous,
    row_number,
    running_sum,
    total,
)
from casetally.operators.versions import (
    filter_timestamped_rows,
    build_version_history,
    is_delete,
)
from casetally.plans.cases import DAY_KEY, ORDER, report_date
from casetally.plans.figures import build_date_spine, with_empty_days
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs

AUDITED_FIELDS = (
    "patient_id",
    "regimen_name",
    "assigned_to_name",
    "date_of_service",
    "report_date",
)


def build_status_intervals(logs: ChangeLogs) -> DataFrame:
    """Collapse an order's consecutive versions with the same status label into one interval row.

    An interval is valid from its first version until the next status change, whose label is
    ``next_status``. A delete closes an interval without opening one and leaves ``next_status``
    null. Versions without a source timestamp cannot be placed in time and are skipped.
    """
    status = when(~is_delete(), label("master_auth_status")).alias("status")
    status_changes = (
        build_version_history(filter_timestamped_rows(logs.statuses), ORDER, status)
        .add(
            before=previous("status"), position=row_number(), all_versions=total(lit(1))
        )
        .where(~col("status").eqNullSafe(col("before.status")))
        .add(
            after=following("status", "source_timestamp", "position"),
            stay_no=running_sum(isnotnull("status").cast("int")),
        )
    )
    return status_changes.rows.where("status IS NOT NULL").selectExpr(
        "org_id",
        "order_id",
        "stay_no",
        "status",
        "timestamp_millis(source_timestamp) AS valid_from",
        "timestamp_millis(after.source_timestamp) AS valid_to",
        "coalesce(after.position, all_versions + 1) - position AS versions",
        "after.status AS next_status",
    )


def get_status_transitions(logs: ChangeLogs) -> DataFrame:
    """Return one row per closed interval. A null ``to_status`` means the status was deleted."""
    closed_intervals = build_status_intervals(logs).where("valid_to IS NOT NULL")
    return closed_intervals.withColumnsRenamed(
        {"status": "from_status", "next_status": "to_status"}
    )


def status_transitions(logs: ChangeLogs) -> DataFrame:
    """Compute each transition's frequency and mean time in the source status, per tenant."""
    from_status_window = Window.partitionBy("org_id", "from_status")
    return (
        get_status_transitions(logs)
        .groupBy("org_id", "from_status", "to_status")
        .agg(
            count("*").alias("moves"),
            count_distinct("order_id").alias("orders"),
            avg(hours_between("valid_from", "valid_to")).alias("mean_hours"),
        )
        .withColumn("share", col("moves") / F.sum("moves").over(from_status_window))
    )


def estimate_outcome_probabilities(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Estimate the probability that an order in each open status ends approved, denied or cancelled.

    Statuses are modelled as a Markov chain using the tenant's historical transitions. The remaining
    probability is that of being deleted or never reaching a terminal status.
    """
    absorbing_states = {
        "p_approved": settings.approved_statuses,
        "p_denied": settings.denied_statuses,
        "p_cancelled": settings.cancelled_statuses,
    }
    transition_counts = (
        get_status_transitions(logs)
        .groupBy("org_id", "from_status", "to_status")
        .count()
        .toDF("chain", "state", "target", "weight")
    )
    probabilities = compute_absorption_probabilities(
        transition_counts, absorbing_states
    )
    return probabilities.withColumnsRenamed({"chain": "org_id", "state": "status"})


def compute_pending_backlog(
    logs: ChangeLogs,
    start_date: date,
    end_date: date,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count orders entering and exiting a pending status each day, and the end-of-day backlog.

    The backlog is a running sum over two events per interval, so cost does not depend on interval
    length. Events before the range are assigned to the day before it as the opening balance.
    """
    opening_balance_date = lit(start_date - timedelta(days=1))

    def build_event(timestamp_column: str, entered: int) -> Column:
        return struct(
            local_date(timestamp_column, settings.time_zone).alias("report_date"),
            lit(entered).alias("entered"),
            lit(1 - entered).alias("exited"),
        )

    events = (
        build_status_intervals(logs)
        .where(settings.lists("pending_statuses", "status"))
        .select(
            "org_id",
            inline(array(build_event("valid_from", 1), build_event("valid_to", 0))),
        )
        .where(col("report_date") <= end_date)
        .withColumn("report_date", greatest("report_date", opening_balance_date))
    )
    date_spine = build_date_spine(
        settings.tenants(logs.statuses), lit(start_date), lit(end_date)
    )
    cumulative_window = Window.partitionBy("org_id").orderBy("report_date")
    return (
        with_empty_days(events, date_spine)
        .groupBy(DAY_KEY)
        .agg(*sums("entered", "exited"))
        .withColumn(
            "backlog", F.sum(col("entered") - col("exited")).over(cumulative_window)
        )
        .where(col("report_date") > opening_balance_date)
        .withColumnRenamed("report_date", "day")
    )


def get_field_changes(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the order audit trail: one row per version and field changed from the previous version.

    Values are compared exactly and cast to strings. Deletes are skipped, since most carry no values.
    """
    upserts = logs.orders.where(~is_delete()).withColumn(
        "report_date", report_date(settings)
    )
    versions = build_version_history(upserts, ORDER, *AUDITED_FIELDS).add(
        version_no=row_number(), before=previous(*AUDITED_FIELDS)
    )
    comparisons = [
        struct(
            lit(field).alias("field"),
            col(f"before.{field}").cast("string").alias("old_value"),
            col(field).cast("string").alias("new_value"),
        )
        for field in AUDITED_FIELDS
    ]
    return (
        versions.rows.where("version_no > 1")
        .select("org_id", "order_id", "version_no", inline(array(*comparisons)))
        .where("NOT old_value <=> new_value")
    )
