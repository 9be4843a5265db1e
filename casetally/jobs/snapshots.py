"""Maintain current-state tables by merging each batch of changes without rereading older ones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, trunc

from casetally.functions.dates import utc_date
from casetally.operators.versions import filter_newer_than_stored, get_latest_versions
from casetally.plans.scope import CREATED_MONTH
from casetally.session import run_concurrently, use_small_partitions
from casetally.sources.files import Location
from casetally.sources.keyed_table import KeyedTable, add_rekey_tombstones
from casetally.sources.logs import ChangeLogs
from casetally.sources.scratch import scratch_scope
from casetally.sources.tables import LOGS, ORDER_LOG, Table


class SnapshotStore:
    """Stores the latest version of every record in the four logs, with all columns.

    Deletes are kept as tombstones, so a late-arriving older version cannot restore a record.
    ``writes`` counts the batches that wrote the record.

    Syncs look up orders by creation month and other records by order ID. The lookup column is part
    of the stored key to allow predicate pushdown, and orders are partitioned by it.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self._tables = {log: _table(Location(spark, folder), log) for log in LOGS}

    def merge(self, batch: ChangeLogs) -> None:
        """Upsert records that are newer than their stored version. Idempotent for a given batch."""
        changes_by_log = {log: batch[log] for log in LOGS}
        with use_small_partitions(self.spark):
            run_concurrently(
                self.spark, lambda log: self._merge_log(log, changes_by_log[log]), LOGS
            )

    def logs(self) -> ChangeLogs:
        """Return the snapshots, which current-state reports can read instead of the raw logs."""
        return ChangeLogs(
            lambda log: self._tables[log].read(),
            is_snapshot=True,
            load_some=lambda log, row_filter: self._tables[log].read(row_filter),
        )

    def _merge_log(self, log: Table, changes_df: DataFrame) -> None:
        table = self._tables[log]
        record_key = [log.key, "org_id"]
        lookup_column = _get_lookup_column(log)
        batch_id = table.next_batch_id()
        incoming_df = get_latest_versions(changes_df.select(*log.columns), record_key)
        if log is ORDER_LOG:
            incoming_df = incoming_df.withColumn(
                CREATED_MONTH, trunc(utc_date("created_at"), "month")
            )
        with scratch_scope():
            existing_df = table.candidates(changes_df, batch_id)
            newer_df = filter_newer_than_stored(
                incoming_df, existing_df, record_key, "writes", lookup_column
            )
            write_count = coalesce("previous.writes", lit(0)) + 1
            upserts_df = add_rekey_tombstones(
                newer_df.withColumn("writes", write_count), lookup_column
            )
            table.write(batch_id, upserts_df, rebalance=False)


def _get_lookup_column(log: Table) -> str:
    return CREATED_MONTH if log is ORDER_LOG else "order_id"


def _table(folder: Location, log: Table) -> KeyedTable:
    record_key = [log.key, "org_id"]
    columns = {**log.columns, "writes": "bigint"}
    table_key = list(dict.fromkeys([*record_key, _get_lookup_column(log)]))
    # A row with a null ID never matches a stored row, so its write count is never incremented.
    rewrite_condition = f"writes > 1 OR {log.key} IS NULL"
    if log is ORDER_LOG:
        columns[CREATED_MONTH] = "date"
        return KeyedTable(
            folder / log.name,
            columns,
            table_key,
            record_key,
            CREATED_MONTH,
            rewrite_condition,
        )
    return KeyedTable(
        folder / log.name, columns, table_key, record_key, rewrites=rewrite_condition
    )
