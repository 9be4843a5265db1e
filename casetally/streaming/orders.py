"""Streaming jobs that track current order state, status counts and assignment SLA breaches."""

from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, timestamp_millis, when

from casetally.functions.dates import hours_between, local_date
from casetally.functions.text import label, or_empty
from casetally.operators.versions import (
    VERSION_COLUMNS,
    filter_timestamped_rows,
    is_delete,
    filter_newer_than_stored,
    get_latest_versions,
    version,
    filter_keyed_rows,
)
from casetally.plans.cases import ORDER
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import FEED_COLUMNS
from casetally.streaming.job import StreamJob, increment_counts


class CurrentOrders(StreamJob):
    """Maintains a snapshot of non-deleted orders with their current status.

    The state store holds each order's latest version and latest status, including deletes, so a
    status can arrive before its order and a late-arriving older version has no effect.
    """

    @cached_property
    def orders(self) -> KeyedTable:
        return self.table(
            "orders",
            ORDER,
            org_id="string",
            order_id="string",
            report_date="date",
            regimen_name="string",
            assignee="string",
            status="string",
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        order_version = version("created_at", "regimen_name", "assigned_to_name")
        events = logs.orders.select(*ORDER, order_version.alias("details")).unionByName(
            logs.statuses.select(*ORDER, version("master_auth_status").alias("status")),
            allowMissingColumns=True,
        )
        current_status = when(
            ~is_delete("status.change_type"), label("status.master_auth_status")
        )
        return (
            filter_keyed_rows(events)
            .groupBy(ORDER)
            .agg(F.max("details").alias("details"), F.max("status").alias("status"))
            .where("details IS NOT NULL")
            .select(
                *ORDER,
                local_date("details.created_at", self.settings.time_zone).alias(
                    "report_date"
                ),
                "details.regimen_name",
                label("details.assigned_to_name").alias("assignee"),
                or_empty(current_status).alias("status"),
                is_delete("details.change_type").alias(TOMBSTONE_COLUMN),
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.orders.write(batch_id, batch)

    def read(self) -> DataFrame:
        return self.orders.read()


class StatusCounts(StreamJob):
    """Counts orders per tenant and status label.

    Each batch compares its records with their stored versions. For changed records only, it
    decrements the previous status count and increments the new one.
    """

    @cached_property
    def statuses(self) -> KeyedTable:
        string_columns = dict.fromkeys([*ORDER, "status", "came_from"], "string")
        version_columns = {name: FEED_COLUMNS[name] for name in VERSION_COLUMNS}
        return self.table("statuses", ORDER, **string_columns, **version_columns)

    @cached_property
    def counts(self) -> KeyedTable:
        key = ["org_id", "status"]
        return self.table(
            "counts", key, org_id="string", status="string", orders="bigint"
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        status = when(~is_delete(), label("master_auth_status"))
        return logs.statuses.select(*ORDER, *VERSION_COLUMNS, status.alias("status"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        incoming = get_latest_versions(batch, ORDER)
        with self.statuses.matching(incoming, ORDER, batch_id) as stored:
            transitions = filter_newer_than_stored(incoming, stored, ORDER, "status")
            self.statuses.write(
                batch_id, transitions.withColumn("came_from", col("previous.status"))
            )
        increments = self.statuses.written(batch_id).selectExpr(
            "org_id", "stack(2, status, 1, came_from, -1) AS (status, orders)"
        )
        increment_counts(self.counts, increments.where("status IS NOT NULL"), batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


class AssignmentBreaches(StreamJob):
    """Tracks orders that were neither assigned nor deleted within 24 hours of first being seen.

    A breach depends on when an order was first seen, assigned and deleted. Late data can only move
    these timestamps earlier, which may add or retract a breach. Orders still within their deadline
    are stored too, and become breaches at read time once it passes, even if no new data arrives.
    """

    allowance = timedelta(hours=24)

    @cached_property
    def unassigned(self) -> KeyedTable:
        return self.table(
            "unassigned",
            ORDER,
            org_id="string",
            order_id="string",
            first_seen_at="timestamp",
            assigned_at="timestamp",
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        event_time = timestamp_millis("source_timestamp")
        is_assigned = ~self.settings.lists(
            "unassigned_labels", label("assigned_to_name")
        )
        wait_hours = hours_between("first_seen_at", least("assigned_at", "deleted_at"))
        return (
            filter_timestamped_rows(logs.orders)
            .groupBy(ORDER)
            .agg(
                F.min(when(~is_delete(), event_time)).alias("first_seen_at"),
                F.min(when(~is_delete() & is_assigned, event_time)).alias(
                    "assigned_at"
                ),
                F.min(when(is_delete(), event_time)).alias("deleted_at"),
            )
            .where("first_seen_at IS NOT NULL")
            .withColumn(
                TOMBSTONE_COLUMN, wait_hours <= self.allowance / timedelta(hours=1)
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.unassigned.write(batch_id, batch)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the orders that have missed their assignment deadline as of ``now``."""
        cutoff = (now or datetime.now(UTC)).astimezone(UTC) - self.allowance
        return self.unassigned.read().where(col("first_seen_at") <= cutoff)
