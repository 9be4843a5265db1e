"""Streaming jobs that raise denial alerts and track undocumented denials."""

from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    isnotnull,
    isnull,
    lit,
    timestamp_millis,
    when,
)

from casetally.functions.text import label
from casetally.operators.versions import (
    VERSION_COLUMNS,
    filter_timestamped_rows,
    is_delete,
    filter_keyed_rows,
)
from casetally.plans.cases import ORDER
from casetally.plans.nearby_comments import aggregate_comments_near_denials
from casetally.settings import Settings
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import cached
from casetally.sources.tables import (
    COMMENT_LOG,
    STATUS_LOG,
    read_table_or_empty,
    replace_partitions,
)
from casetally.streaming.job import StreamJob, deduplicate_stream

_ALERT_COLUMNS = {
    "org_id": "string",
    "order_id": "string",
    "by_status": "boolean",
    "by_comment": "boolean",
    "signals": "bigint",
    "first_signal_at": "timestamp",
}


def _union_statuses_and_comments(logs: ChangeLogs, settings: Settings) -> DataFrame:
    """Union the status and comment logs and flag denials.

    Deletes and rows without an order are dropped. Only comments have a non-null ``id``.
    """
    is_denial = when(
        isnull("id"), settings.lists("denied_statuses", label("master_auth_status"))
    ).otherwise(settings.lists("denial_comment_types", label("comment_type")))
    events = filter_keyed_rows(logs.stacked([STATUS_LOG, COMMENT_LOG]))
    return events.where(isnotnull("order_id") & ~is_delete()).withColumn(
        "is_denial", is_denial
    )


class DenialAlerts(StreamJob):
    """Maintains one alert per order that has ever had a denied status or a denial comment.

    Signal counts are cumulative, and later edits do not retract them. The batch containing an
    order's first signal also writes one notification to the outbox partition ``batch=<number>``.
    """

    @cached_property
    def alerts(self) -> KeyedTable:
        return self.table("alerts", ORDER, **_ALERT_COLUMNS)

    def changes(self, logs: ChangeLogs) -> DataFrame:
        signals = _union_statuses_and_comments(logs, self.settings).where("is_denial")
        return deduplicate_stream(
            signals.select(*ORDER, *VERSION_COLUMNS, "id")
        ).selectExpr(
            *ORDER,
            "id IS NULL AS by_status",
            "id IS NOT NULL AS by_comment",
            "1 AS signals",
            "timestamp_millis(source_timestamp) AS first_signal_at",
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._combined(batch)) as incoming:
            stored = self.alerts.lookup(incoming.select(ORDER), batch_id)
            outbox = self.location / "outbox"
            # Don't overwrite the partition on replay: its notifications may already have been sent.
            if not (outbox / f"batch={batch_id}").exists():
                new_alerts = incoming.join(stored, ORDER, "left_anti")
                replace_partitions(
                    new_alerts.withColumn("batch", lit(batch_id)), outbox.path, "batch"
                )
            self.alerts.write(batch_id, self._combined(stored.unionByName(incoming)))

    def read(self) -> DataFrame:
        return self.alerts.read()

    def notices(self) -> DataFrame:
        """Read the outbox, which holds each alert's initial state and the batch that raised it."""
        columns = {**_ALERT_COLUMNS, "batch": "bigint"}
        return read_table_or_empty(self.spark, (self.location / "outbox").path, columns)

    @staticmethod
    def _combined(alerts: DataFrame) -> DataFrame:
        return alerts.groupBy(ORDER).agg(
            bool_or("by_status").alias("by_status"),
            bool_or("by_comment").alias("by_comment"),
            F.sum("signals").alias("signals"),
            F.min("first_signal_at").alias("first_signal_at"),
        )


class UndocumentedDenials(StreamJob):
    """Tracks denied statuses with no denial comment within 24 hours before or after.

    A stream-stream outer join cannot retract a row when the comment arrives weeks late. Instead,
    denials and comments are stored as they arrive, and each batch re-evaluates the denials close
    in time to its events.
    """

    allowance = timedelta(hours=24)

    @cached_property
    def evidence(self) -> KeyedTable:
        columns = {
            "order_id": "string",
            "org_id": "string",
            "at": "bigint",
            "id": "string",
            "is_denial": "boolean",
        }
        return self.table("evidence", list(columns), filed_by=ORDER, **columns)

    @cached_property
    def undocumented(self) -> KeyedTable:
        return self.table(
            "undocumented",
            [*ORDER, "denied_at"],
            org_id="string",
            order_id="string",
            denied_at="timestamp",
            other_comments="bigint",
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        return (
            filter_timestamped_rows(_union_statuses_and_comments(logs, self.settings))
            .where("is_denial OR id IS NOT NULL")
            .selectExpr(*ORDER, "source_timestamp AS at", "id", "is_denial")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        tolerance_millis = self.allowance // timedelta(milliseconds=1)
        with cached(batch.distinct()) as incoming:
            self.evidence.write(batch_id, incoming)
            events = self._stored_near(
                incoming, tolerance_millis, batch_id
            ).unionByName(incoming)
            denials = events.where("id IS NULL").distinct()
            comment_stats = aggregate_comments_near_denials(
                denials, events.where("id IS NOT NULL"), tolerance_millis
            )
            updates = comment_stats.select(
                *ORDER,
                timestamp_millis("at").alias("denied_at"),
                col("comments").alias("other_comments"),
                col("documented").alias(TOMBSTONE_COLUMN),
            )
            self.undocumented.write(batch_id, updates)

    def read(self, now: datetime | None = None) -> DataFrame:
        """Return the undocumented denials whose grace period has expired as of ``now``."""
        cutoff = (now or datetime.now(UTC)).astimezone(UTC) - self.allowance
        return self.undocumented.read().where(col("denied_at") <= cutoff)

    def _stored_near(
        self, incoming: DataFrame, tolerance_millis: int, batch_id: int
    ) -> DataFrame:
        """Look up the stored denials that incoming events can affect, and their nearby comments."""
        time_ranges = incoming.groupBy(ORDER).agg(
            F.min("at").alias("first"), F.max("at").alias("last")
        )
        margin = when(isnull("id"), tolerance_millis).otherwise(2 * tolerance_millis)
        in_range = col("at").between(col("first") - margin, col("last") + margin)
        return self.evidence.lookup(
            incoming, batch_id, lambda df: df.join(time_ranges, ORDER).where(in_range)
        )
