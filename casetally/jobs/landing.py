"""Ingest the change feed into a landing store partitioned by tenant, and compact old logs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    url_encode,
)

from casetally.operators.skew import find_hot_keys
from casetally.operators.versions import (
    VERSION_COLUMNS,
    compacted,
    first_per_key,
    is_delete,
    version,
)
from casetally.session import run_concurrently, use_small_partitions
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import LOG_COMPRESSION, LOGS, Table, read_table_or_empty

QUARANTINE = "quarantine"

_GROUP_KEY = ["log_name", "org_id"]


class LandingStore:
    """Deduplicated history of all ingested rows, stored in ``<log>.parquet/tenant=id-<org_id>/``.

    Rows without a tenant go to the ``tenant=quarantine`` partition. The store uses the input data
    layout, so ``ChangeLogs.read`` and ``ChangeLogs.stream`` can read it directly.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def land(self, batch: ChangeLogs) -> None:
        """Append the rows that are not already stored. Idempotent for a given batch."""
        stored_logs = self.logs()
        validated_dfs = {log: batch[log] for log in LOGS}

        def ingest_log(log: Table) -> None:
            # The version columns uniquely identify a row, so read only those from the store.
            existing_versions_df = stored_logs[log].select(version().alias("_version"))
            incoming_df = _deduplicate_hot_rows(validated_dfs[log]).withColumn(
                "_version", version()
            )
            tenant = coalesce(concat(lit("id-"), url_encode("org_id")), lit(QUARANTINE))
            # A single shuffle co-locates duplicates, combines small tenants and splits large ones.
            range_columns = ["tenant", *VERSION_COLUMNS, log.key]
            partitioned_df = (
                incoming_df.join(existing_versions_df, "_version", "left_anti")
                .select(*log.columns, tenant.alias("tenant"))
                .repartitionByRange(*range_columns)
            )
            dedup_columns = list(dict.fromkeys([*range_columns, *log.columns]))
            first_per_key(partitioned_df, dedup_columns, ["tenant"]).write.parquet(
                log.path(self.folder),
                "append",
                partitionBy="tenant",
                compression=LOG_COMPRESSION,
            )

        with use_small_partitions(self.spark):
            run_concurrently(self.spark, ingest_log, LOGS)

    def logs(self) -> ChangeLogs:
        """Return all stored rows, including quarantined ones."""
        return ChangeLogs(
            lambda log: read_table_or_empty(
                self.spark, log.path(self.folder), log.columns
            )
        )

    def receipt(self, batch: ChangeLogs) -> DataFrame:
        """Return batch row counts and current store statistics per log and tenant."""
        batch_counts_df = (
            batch.stacked().groupBy(_GROUP_KEY).agg(count("*").alias("delivered_rows"))
        )
        store_stats_df = (
            self.logs()
            .stacked()
            .groupBy(_GROUP_KEY)
            .agg(
                count("*").alias("stored_rows"),
                count_distinct("record_id").alias("records"),
                count_if(is_delete()).alias("deletes"),
                count_if(isnull("source_timestamp")).alias("undated_rows"),
                F.max("ingested_at").alias("last_ingested_at"),
            )
        )
        # Union and group instead of joining, since a join would not match rows with a null tenant.
        combined_df = batch_counts_df.unionByName(
            store_stats_df, allowMissingColumns=True
        )
        aggregates = [
            F.max(name).alias(name)
            for name in combined_df.columns
            if name not in _GROUP_KEY
        ]
        return combined_df.groupBy(_GROUP_KEY).agg(*aggregates).fillna(0)


def _deduplicate_hot_rows(df: DataFrame) -> DataFrame:
    """Deduplicate hot-key rows that would overload a single task. Other duplicates are kept."""
    hot_keys = find_hot_keys(df, VERSION_COLUMNS)
    if not hot_keys:
        return df
    return df.where(~hot_keys.matches()).union(df.where(hot_keys.matches()).distinct())


def compact_logs(
    spark: SparkSession, logs: ChangeLogs, folder: str, cutoff: datetime
) -> None:
    """Write the logs to a new data folder, dropping versions superseded before the cutoff.

    Point-in-time reports at or after the cutoff give the same results on the copy. Reports that
    need full history, such as first decisions, do not. The source is not modified, and the write
    fails if the target already exists.
    """

    def compact_log(log: Table) -> None:
        compacted_df = compacted(
            logs[log].select(*log.columns), [log.key, "org_id"], cutoff
        )
        compacted_df.write.parquet(log.path(folder))

    run_concurrently(spark, compact_log, LOGS)
