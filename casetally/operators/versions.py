"""Derive record state and version history from a change log.

A record is identified by a key within a tenant. Its versions are its distinct rows, ordered by
``VERSION_COLUMNS`` with nulls treated as oldest; ingestion time does not affect the order. Rows
without a tenant are ignored.

Keys list the most selective column first, because Spark's sorts compare a prefix of the first
column before they compare whole rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from casetally.functions import ColumnOrName, as_column
from casetally.operators.timeline import Timeline, following_min

VERSION_COLUMNS = ("source_timestamp", "change_sequence_number", "uuid", "change_type")
NEWEST_FIRST = tuple(f"{name} DESC" for name in VERSION_COLUMNS)


def version(*payload_cols: ColumnOrName) -> Column:
    """Build a struct of version and payload columns that sorts by version, for ``max``/``min``."""
    return struct(*VERSION_COLUMNS, *payload_cols)


def is_delete(change_type: ColumnOrName = "change_type") -> Column:
    """Return whether the change type is exactly ``DELETE``. Null evaluates to false."""
    return as_column(change_type).eqNullSafe("DELETE")


def filter_keyed_rows(change_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null tenant ID."""
    return change_log.where("org_id IS NOT NULL")


def filter_timestamped_rows(change_log: DataFrame) -> DataFrame:
    """Keep rows with a non-null tenant ID and source timestamp."""
    return change_log.where("org_id IS NOT NULL AND source_timestamp IS NOT NULL")


def first_per_key(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key. Keys and ordering are SQL expressions, e.g. ``orders DESC``.

    Spark plans this as a window group limit on both sides of the shuffle, so each input task emits
    one row per key regardless of skew. The result is partitioned and sorted by the key.
    """
    rank_sql = f"row_number() OVER (PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)})"
    return df.withColumn("_rank", expr(rank_sql)).where("_rank = 1").drop("_rank")


def get_latest_versions(change_log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the full row of each record's latest version, including deletes."""
    return first_per_key(filter_keyed_rows(change_log), key_cols, NEWEST_FIRST)


def get_live_records(change_log: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the latest version of each record, excluding deleted records.

    Deletes are dropped after ranking. Dropping them first would bring older versions back.
    """
    return get_latest_versions(change_log, key_cols).where(~is_delete())


def filter_newer_than_stored(
    incoming: DataFrame, stored: DataFrame, key_cols: Sequence[str], *previous_cols: str
) -> DataFrame:
    """Keep incoming rows that are new or newer than the stored version.

    Both inputs must have at most one row per record. The added struct ``previous`` holds the
    version and ``previous_cols`` of the stored row, if there is one.
    """
    previous = stored.select(*key_cols, version(*previous_cols).alias("previous"))
    stored_version = struct(*(f"previous.{name}" for name in VERSION_COLUMNS))
    return incoming.join(previous, list(key_cols), "left").where(
        isnull("previous") | (version() > stored_version)
    )


def compacted(
    change_log: DataFrame, key_cols: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Compact the log by removing duplicates and versions already superseded at the cutoff.

    If the latest version is a delete, it is kept as a tombstone for late-arriving older versions.
    """
    # Versions ingested after the cutoff each get their own group, so they are only deduplicated.
    grouped = change_log.withColumn(
        "_recent", when(col("ingested_at") > lit(cutoff), version())
    )
    return get_latest_versions(grouped, [*key_cols, "_recent"]).drop("_recent")


def build_version_history(
    change_log: DataFrame,
    key_cols: Sequence[str],
    *payload_cols: ColumnOrName,
    backwards: bool = False,
) -> Timeline:
    """Build a deduplicated timeline of each record's versions, oldest first."""
    versions = filter_keyed_rows(change_log).select(
        *key_cols, *VERSION_COLUMNS, *payload_cols
    )
    return Timeline.of_repeating(versions, key_cols, VERSION_COLUMNS, backwards)


def with_superseded_at(
    change_log: DataFrame, key_cols: Sequence[str], *payload_cols: ColumnOrName
) -> DataFrame:
    """Add ``superseded_at`` to each version: the earliest ingestion of a newer version, or null.

    A version is current from ``ingested_at`` until ``superseded_at``. An out-of-order version is
    superseded before it is ingested, so it is never current.
    """
    history = build_version_history(
        change_log, key_cols, "ingested_at", *payload_cols, backwards=True
    )
    return history.add(superseded_at=following_min("ingested_at")).rows
