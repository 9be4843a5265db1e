"""Base class and helpers for streaming jobs: startup, checkpoint recovery and deduplication."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence
from contextlib import ExitStack
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from casetally.functions.numbers import sums
from casetally.session import (
    default_conf,
    get_shuffle_partitions,
    use_small_partitions,
    with_shuffle_partitions,
)
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.files import Location
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import scratch_scope

# State is unbounded without a watermark, so keep it on disk in RocksDB rather than on the heap.
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each open state store partition holds write buffers, which a short-lived run can free on commit.
UNLOAD_ON_COMMIT_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}
# Target bytes of input log files per state store partition in a batch.
STATE_PARTITION_BYTES = 8 << 20


class StreamJob(ABC):
    """Base class for streaming jobs that maintain tables from the change logs.

    The tables and checkpoint share one folder, so a new job on the same folder resumes where the
    previous one stopped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
    ) -> None:
        self.spark = spark
        self.location = Location(spark, folder)
        self.settings = settings

    @abstractmethod
    def changes(self, logs: ChangeLogs) -> DataFrame:
        """Build the streaming DataFrame of changes to apply."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent when the last batch is replayed."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last applied batch."""

    def start(
        self, logs: ChangeLogs, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as ``5 minutes``, or else ``availableNow``.

        Adaptive query execution cannot split state store partitions, and their count is fixed on
        the first start. It is therefore sized from the backlog if the session's count is too low.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.changes(logs)
            .writeStream.outputMode("update")
            .option("checkpointLocation", (self.location / "checkpoint").path)
            .trigger(**trigger)
            .foreachBatch(self._apply_and_tidy)
        )
        num_partitions = math.ceil(logs.backlog() / STATE_PARTITION_BYTES)
        with default_conf(self.spark, STATE_STORE_CONF), ExitStack() as stack:
            if num_partitions > get_shuffle_partitions(self.spark):
                stack.enter_context(with_shuffle_partitions(self.spark, num_partitions))
                stack.enter_context(
                    default_conf(
                        self.spark, {} if trigger_interval else UNLOAD_ON_COMMIT_CONF
                    )
                )
            return writer.start()

    def catch_up(self, logs: ChangeLogs) -> Self:
        """Process all available data, then stop."""
        with use_small_partitions(self.spark):
            self.start(logs).awaitTermination()
        return self

    def table(
        self,
        name: str,
        key: Sequence[str],
        filed_by: Sequence[str] | None = None,
        **columns: str,
    ) -> KeyedTable:
        """Define a keyed table in the job's folder. ``columns`` maps column names to types."""
        return KeyedTable(self.location / name, columns, key, filed_by)

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.apply(batch, batch_id)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation combines
    duplicates before the shuffle, but re-emits a row whenever a later batch repeats it, so rows
    seen at more than one batch timestamp are filtered out. Batch timestamps are checkpointed,
    which makes replays deterministic.
    """
    flagged_df = (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
    )
    return flagged_df.where("_is_new").drop("_is_new")


def increment_counts(table: KeyedTable, increments: DataFrame, batch_id: int) -> None:
    """Add per-key increments to a table of counts, deleting keys whose counts all reach 0."""
    count_columns = [name for name in table.columns if name not in table.key]
    increments = increments.groupBy(table.key).agg(*sums(*count_columns))
    with table.matching(increments, table.key, batch_id) as stored:
        totals = (
            stored.unionByName(increments).groupBy(table.key).agg(*sums(*count_columns))
        )
        is_zero = expr(" AND ".join(f"{name} = 0" for name in count_columns))
        table.write(batch_id, totals.withColumn(TOMBSTONE_COLUMN, is_zero))
