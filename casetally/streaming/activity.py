"""Streaming jobs for activity metrics: hourly change counts and per-order work sessions."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)

from casetally.functions.numbers import floor_to, sums
from casetally.operators.versions import (
    VERSION_COLUMNS,
    filter_timestamped_rows,
    is_delete,
)
from casetally.plans.cases import ORDER
from casetally.session import default_conf
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import COMMENT_LOG, STATUS_LOG
from casetally.streaming.job import StreamJob, increment_counts, deduplicate_stream

MILLIS_PER_MINUTE = 60_000

# Keep partitions small: session rows are narrow and compress well, and the merge task holds three
# copies of each.
_COALESCE_CONF = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


class HourlyChanges(StreamJob):
    """Counts distinct changes and deletes per log, tenant and UTC hour of event time."""

    @cached_property
    def counts(self) -> KeyedTable:
        return self.table(
            "counts",
            ["hour_start", "org_id", "log_name"],
            log_name="string",
            org_id="string",
            hour_start="timestamp",
            changes="bigint",
            deletes="bigint",
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        return deduplicate_stream(
            filter_timestamped_rows(logs.stacked()).select(
                *VERSION_COLUMNS, "log_name", "org_id"
            )
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        hour_start = timestamp_millis(
            floor_to("source_timestamp", 60 * MILLIS_PER_MINUTE)
        )
        increments = batch.select(
            "log_name",
            "org_id",
            hour_start.alias("hour_start"),
            lit(1).alias("changes"),
            is_delete().cast("int").alias("deletes"),
        )
        increment_counts(self.counts, increments, batch_id)

    def read(self) -> DataFrame:
        return self.counts.read()


class WorkSessions(StreamJob):
    """Sessionizes each order's status changes and comments using a 30-minute inactivity gap.

    Spark's session windows either require a watermark or rewrite all sessions in every batch.
    Instead, each batch merges its events with the stored sessions of the affected orders, so a
    late event can extend a session or merge two.
    """

    gap_millis = 30 * MILLIS_PER_MINUTE

    @cached_property
    def sessions(self) -> KeyedTable:
        return self.table(
            "sessions",
            [*ORDER, "started_at"],
            filed_by=ORDER,
            org_id="string",
            order_id="string",
            started_at="timestamp",
            ended_at="timestamp",
            status_touches="bigint",
            comment_touches="bigint",
        )

    def changes(self, logs: ChangeLogs) -> DataFrame:
        events = filter_timestamped_rows(logs.stacked([STATUS_LOG, COMMENT_LOG])).where(
            "order_id IS NOT NULL"
        )
        is_status = (col("log_name") == STATUS_LOG.name).alias("is_status")
        return deduplicate_stream(events.select(*ORDER, *VERSION_COLUMNS, is_status))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        partial_sessions = self._bursts(batch)
        with self.sessions.matching(partial_sessions, ORDER, batch_id) as stored:
            existing = stored.withColumn("is_stored", lit(True))
            incoming = partial_sessions.withColumn("is_stored", lit(False))
            with default_conf(self.spark, _COALESCE_CONF):
                self.sessions.write(
                    batch_id, self._merged(existing.unionByName(incoming))
                )

    def read(self) -> DataFrame:
        return self.sessions.read()

    def _bursts(self, events: DataFrame) -> DataFrame:
        """Pre-aggregate events into tumbling windows the length of the session gap.

        An order's events within one window always belong to the same session. This leaves at most
        two rows per order per hour, however often the order is updated.
        """
        event_time = timestamp_millis("source_timestamp")
        return (
            events.groupBy(
                *ORDER, floor_to("source_timestamp", self.gap_millis).alias("slot")
            )
            .agg(
                F.min(event_time).alias("started_at"),
                F.max(event_time).alias("ended_at"),
                count_if("is_status").alias("status_touches"),
                count_if(~col("is_status")).alias("comment_touches"),
            )
            .drop("slot")
        )

    def _merged(self, partial_sessions: DataFrame) -> DataFrame:
        """Return new and updated sessions, plus tombstones for stored sessions merged into them."""
        order_window = Window.partitionBy(ORDER).orderBy("started_at")
        previous_end = F.max("ended_at").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_within_gap = (
            unix_millis("started_at") - unix_millis(previous_end) < self.gap_millis
        )
        session_start = when(is_within_gap, None).otherwise(col("started_at"))
        # If a stored session now starts earlier, also emit its old key so that it can be deleted.
        session_keys = expr(
            "IF(is_stored AND started_at > session, array(session, started_at), NULL)"
        )
        return (
            partial_sessions.withColumn("opening", session_start)
            .withColumn("session", F.max("opening").over(order_window))
            .withColumn("started_at", explode(coalesce(session_keys, array("session"))))
            .groupBy(
                *ORDER,
                "started_at",
                expr("started_at > session").alias(TOMBSTONE_COLUMN),
            )
            .agg(
                F.max("ended_at").alias("ended_at"),
                *sums("status_touches", "comment_touches"),
                bool_and("is_stored").alias("unchanged"),
            )
            .where(col(TOMBSTONE_COLUMN) | ~col("unchanged"))
        )
