"""Data quality checks for change feed problems that silently distort the dashboard."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    timestamp_millis,
    unix_micros,
    unix_millis,
    when,
)

from casetally.functions.dates import hours_between, utc_date
from casetally.functions.numbers import floor_to, sum_if, sums
from casetally.operators.skew import find_hot_keys, join_parent
from casetally.operators.versions import (
    NEWEST_FIRST,
    filter_timestamped_rows,
    first_per_key,
    is_delete,
    get_live_records,
    version,
    with_superseded_at,
)
from casetally.plans.cases import ORDER
from casetally.sources.logs import STACKED_RECORD_KEY, ChangeLogs
from casetally.sources.tables import COMMENT_LOG, DEMOGRAPHICS_LOG, STATUS_LOG


def orphan_records(logs: ChangeLogs) -> DataFrame:
    """Return live statuses, demographics and comments with no live order, and the ``reason``."""
    child_changes = logs.stacked([STATUS_LOG, DEMOGRAPHICS_LOG, COMMENT_LOG])
    # Keep rows without a tenant, since they show that an order id exists somewhere.
    latest_orders = first_per_key(logs.orders, ORDER, NEWEST_FIRST)
    # The lists have at most one entry per tenant.
    tenants_by_order = latest_orders.groupBy("order_id").agg(
        collect_list(when(~is_delete(), col("org_id"))).alias("live_in"),
        collect_list(when(is_delete(), col("org_id"))).alias("deleted_in"),
    )
    reason = (
        when(isnull("order_id"), "no_order_id")
        .when(isnull("live_in"), "order_unknown")
        .when(array_contains("deleted_in", col("org_id")), "order_deleted")
        .when(~array_contains("live_in", col("org_id")), "other_tenant")
    )
    live_records = get_live_records(child_changes, STACKED_RECORD_KEY).select(
        *STACKED_RECORD_KEY, "order_id"
    )
    return (
        join_parent(
            live_records,
            tenants_by_order,
            find_hot_keys(child_changes, ["order_id"]),
            "left",
        )
        .select("log_name", "org_id", "record_id", "order_id", reason.alias("reason"))
        .where("reason IS NOT NULL")
    )


def find_missed_deletes(logs: ChangeLogs) -> DataFrame:
    """Find records that are still live because a newer delete had a different or null tenant.

    Rows are aggregated to one per key and tenant before comparing across tenants. The latest
    cross-tenant delete is the key's latest delete or, if that is the tenant's own, the latest
    delete among the remaining tenants.
    """
    record_window = Window.partitionBy("record_id", "log_name")
    owns_latest_delete = col("org_id").eqNullSafe(col("newest_delete.org_id"))
    next_latest_delete = F.max(when(~owns_latest_delete, col("own_delete"))).over(
        record_window
    )
    cross_tenant_delete = when(owns_latest_delete, next_latest_delete).otherwise(
        col("newest_delete")
    )
    return (
        logs.stacked()
        .groupBy(*STACKED_RECORD_KEY)
        .agg(
            F.max(version("org_id")).alias("newest"),
            F.max(when(is_delete(), version("org_id"))).alias("own_delete"),
        )
        .withColumn("newest_delete", F.max("own_delete").over(record_window))
        .withColumn("foreign_delete", cross_tenant_delete)
        .where(isnotnull("org_id") & ~is_delete("newest.change_type"))
        .where("foreign_delete > newest")
        .selectExpr(
            "log_name",
            "org_id",
            "record_id",
            "newest.uuid AS live_uuid",
            "foreign_delete.uuid AS delete_uuid",
            "foreign_delete.org_id AS delete_org_id",
        )
    )


def compute_feed_lag(
    logs: ChangeLogs, late_threshold: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Compute lag and count late and out-of-order changes, per log and UTC ingestion date."""
    lag_seconds = (
        unix_micros("ingested_at") - col("source_timestamp") * 1000
    ) / 1_000_000
    return (
        with_superseded_at(logs.stacked(), STACKED_RECORD_KEY)
        .groupBy("log_name", utc_date("ingested_at").alias("day"))
        .agg(
            count("*").alias("changes"),
            count_if(lag_seconds > late_threshold.total_seconds()).alias("late"),
            count_if(col("superseded_at") < col("ingested_at")).alias("out_of_order"),
            avg(lag_seconds).alias("mean_lag_seconds"),
            F.max(lag_seconds).alias("max_lag_seconds"),
        )
    )


def detect_outages(
    logs: ChangeLogs, min_hours: int = 3, noise_threshold: int = 10
) -> DataFrame:
    """Detect periods in which most of a log's changes arrived late.

    A change is late if its ingestion lag exceeds an hour; a sync that ran meanwhile missed it. An
    hour is stalled if most of its changes were late. Every feed has a few late rows, and a large
    one delivers a few on time even while it is down. An outage therefore requires more than
    ``noise_threshold`` late changes, and as many on-time changes in non-stalled hours to end it.
    Rows are pre-aggregated by hour, so the windows process one row per log and hour.
    """
    hour_ms = 3_600_000
    is_late = unix_millis("ingested_at") - col("source_timestamp") > hour_ms
    hourly_counts = (
        filter_timestamped_rows(logs.stacked())
        .groupBy("log_name", floor_to("source_timestamp", hour_ms).alias("hour"))
        .agg(
            count_if(is_late).alias("held_rows"),
            count_if(~is_late).alias("punctual_rows"),
        )
    )
    log_window = Window.partitionBy("log_name").orderBy("hour")
    is_stalled = col("held_rows") > col("punctual_rows")
    has_recovered = col("in_order") - lag("in_order").over(log_window) > noise_threshold
    return (
        hourly_counts.withColumn(
            "in_order", sum_if(~is_stalled, "punctual_rows").over(log_window)
        )
        .where(is_stalled)
        .withColumn("has_recovered", has_recovered)
        .withColumn("outage", count_if("has_recovered").over(log_window))
        .groupBy("log_name", "outage")
        .agg(
            timestamp_millis(F.min("hour")).alias("stalled_from"),
            timestamp_millis(F.max("hour") + hour_ms).alias("stalled_until"),
            *sums("held_rows", "punctual_rows"),
        )
        .where(hours_between("stalled_from", "stalled_until") >= min_hours)
        .where(col("held_rows") > noise_threshold)
        .drop("outage")
    )
