"""A merge-on-read table on plain Parquet that accepts numbered batches of upserts and deletes.

Rewriting a large table for each small batch would cause heavy write amplification. Instead, each
batch is written to its own folder, and readers take the row from the latest batch for each key.
To limit the folder count, every eighth batch also compacts the last 8 into one folder, every 64th
the last 64, and so on. Folders are immutable and become visible only once their commit marker
exists, so failed or replayed batches are safe.

Each row is assigned a slot, a hash of its lookup key. A folder is partitioned into buckets of
slots and its files are sorted by slot, so a lookup reads only the relevant buckets and uses
Parquet statistics to skip most of the data in each.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, nullif, posexplode

from casetally.operators.key_filter import KeyFilter
from casetally.operators.versions import first_per_key
from casetally.sources.files import Location
from casetally.sources.scratch import ScratchFolder, cached
from casetally.sources.tables import (
    LOG_COMPRESSION,
    Columns,
    Narrowing,
    to_ddl,
    create_empty_df,
)

TOMBSTONE_COLUMN = "_removed"
MERGE_FACTOR = 8
# Both are part of the storage layout. The slot count bounds what a lookup collects to the driver.
NUM_SLOTS = 4096
NUM_BUCKETS = 16
# Key sets above this size may be too large for Spark to broadcast.
SMALL_LOOKUP_THRESHOLD = 10_000

_MAX_IN_FILTER_VALUES = 10
# Keep Parquet pages small, since a page is the smallest unit that a lookup can read.
_FILE_OPTIONS = {"compression": LOG_COMPRESSION, "parquet.page.row.count.limit": "2000"}
_LATEST_FIRST = ("_batch DESC",)
_COMMIT_MARKER = "_committed"
_BATCH_FOLDER_PATTERN = re.compile(r"batches-(\d+)-(\d+)-\w+")


class _BatchFolder(NamedTuple):
    first: int
    last: int
    name: str


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class KeyedTable:
    """A table with one row per ``key``. Requires a single writer with non-decreasing batch IDs.

    ``filed_by`` lists the SQL expressions over the key that are hashed into a slot, by default the
    full key. Every lookup must be able to supply them. A table that is mostly read by ranges of
    one key column can ``partition_by`` that column instead of by bucket.

    ``rewrites`` is a SQL predicate that must hold for every row whose key was written by an earlier
    batch. When it is set, a full table scan shuffles only those keys to deduplicate them.

    ``echoes`` maps a column to a source column whose value it often duplicates. The source must not
    itself be a key of the mapping. Parquet compresses each column independently, so the files store
    a flag in place of the duplicate value.
    """

    def __init__(
        self,
        location: Location,
        columns: Columns,
        key: Sequence[str],
        filed_by: Sequence[str] | None = None,
        partition_by: str = "_bucket",
        rewrites: str | None = None,
        echoes: Mapping[str, str] | None = None,
    ) -> None:
        self.location = location
        self.columns = columns
        self.key = list(key)
        self._filed_by = list(filed_by or key)
        self._slot = f"pmod(hash({', '.join(self._filed_by)}), {NUM_SLOTS})"
        self._partition_by = partition_by
        self._rewrites = rewrites
        self._echoes = echoes or {}
        self._stored_columns = {
            **columns,
            TOMBSTONE_COLUMN: "boolean",
            "_batch": "bigint",
        }
        self._written_here: dict[str, ScratchFolder] = {}

    def read(self, filter_fn: Narrowing = _identity) -> DataFrame:
        """Read current rows. ``filter_fn`` runs before deduplication and must use only the key."""
        return self._present(self._latest(self._current_folders(None), filter_fn))

    def lookup(
        self, keys: DataFrame, batch_id: int, filter_fn: Narrowing | None = None
    ) -> DataFrame:
        """Return the rows matching ``keys`` as of the start of batch ``batch_id``.

        ``keys`` holds a subset of the key columns. A replayed batch gets the same result. Only the
        keys' slots are read. Spark broadcasts small key sets; for large ones, a prefilter keeps
        unmatched rows out of the shuffle. ``filter_fn``, if given, replaces the semi-join.
        """
        folders = self._current_folders(batch_id)
        if not folders:
            return create_empty_df(self.location.spark, self.columns)
        slots, key_count = keys.selectExpr(
            f"collect_set({self._slot})", "count(*)"
        ).first()

        def filter_by_keys(rows: DataFrame) -> DataFrame:
            if key_count > SMALL_LOOKUP_THRESHOLD:
                rows = KeyFilter(keys, keys.columns).passing(rows)
            return rows.join(keys, keys.columns, "left_semi")

        return self._read_slots(folders, slots, filter_fn or filter_by_keys)

    def candidates(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return stored rows that share ``filed_by`` values with ``rows``, as of the batch's start.

        Matching avoids a shuffle but may return false positives, so this is intended for callers
        that join with the result anyway.
        """
        folders = self._current_folders(batch_id)
        if not folders:
            return create_empty_df(self.location.spark, self.columns)
        key_filter = KeyFilter(rows, self._filed_by)
        return self._read_slots(
            folders, key_filter.hashes(NUM_SLOTS), key_filter.passing
        )

    @contextmanager
    def matching(
        self, rows: DataFrame, on: Sequence[str], batch_id: int
    ) -> Iterator[DataFrame]:
        """Yield the ``lookup`` result for ``rows``, caching ``rows`` for reuse within the block.

        Caching is skipped when there are no earlier batches to search. This avoids caching the
        first batch, which usually contains the full history.
        """
        with cached(rows) if self._current_folders(batch_id) else nullcontext():
            yield self.lookup(rows.select(*on), batch_id)

    def _read_slots(
        self,
        folders: Sequence[_BatchFolder],
        slots: Sequence[int],
        filter_fn: Narrowing,
    ) -> DataFrame:
        slot_filter = _build_slot_filter(sorted(slots))
        return self._present(
            self._latest(folders, lambda rows: filter_fn(rows.where(slot_filter)))
        )

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.where(~col(TOMBSTONE_COLUMN)).select(*self.columns)

    def written(self, batch_id: int) -> DataFrame:
        """Return the rows written by a batch, including tombstones."""
        folders = (
            folder
            for folder in self._folders()
            if folder.first == folder.last == batch_id
        )
        return self._latest([next(filter(self._is_committed, folders))])

    def next_batch_id(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(
            (folder.last + 1 for folder in self._current_folders(None)), default=0
        )

    def write(self, batch_id: int, rows: DataFrame, rebalance: bool = True) -> None:
        """Upsert a batch with at most one row per key. A true ``TOMBSTONE_COLUMN`` deletes the key.

        Disable ``rebalance`` if a shuffle has just distributed the rows evenly. This avoids a
        second shuffle, at the cost of one file per task and bucket.
        """
        if batch_id < self.next_batch_id() - 1:
            raise ValueError(
                f"{self.location.path} is past batch {batch_id}; lost checkpoint?"
            )
        # Start from the table's own session so that the write uses adaptive query execution,
        # which Spark disables in the session of a stateful stream.
        empty_df = create_empty_df(self.location.spark, self._stored_columns)
        batch = empty_df.unionByName(rows, allowMissingColumns=True).select(
            *self._stored_columns
        )
        batch = batch.fillna({TOMBSTONE_COLUMN: False, "_batch": batch_id})
        self._commit(batch, batch_id, batch_id, rebalance)
        self._merge_recent(batch_id)

    def superseded_folders(self) -> list[str]:
        """Return the paths of folders that are no longer needed for reads or batch replay.

        A run deletes only the folders it wrote. The rest are left for a retention job to expire.
        """
        last_id = self.next_batch_id() - 1
        required = self._current_folders(None) + self._current_folders(last_id)
        superseded = (
            f for f in self._folders() if f not in required and f.last < last_id
        )
        return [(self.location / folder.name).path for folder in superseded]

    def _merge_recent(self, batch_id: int) -> None:
        num_batches = 1
        while (batch_id + 1) % (num_batches * MERGE_FACTOR) == 0:
            num_batches *= MERGE_FACTOR
        if num_batches == 1:
            return
        # Delete previously compacted folders; their readers have had several batches to finish.
        for path in self._written_here.keys() & self.superseded_folders():
            self._written_here.pop(path).remove()
        first = batch_id + 1 - num_batches
        recent = [
            folder
            for folder in self._current_folders(batch_id + 1)
            if folder.first >= first
        ]
        merged = self._latest(recent)
        # Retain tombstones as long as an earlier folder may still contain their keys.
        self._commit(
            merged if first else merged.where(~col(TOMBSTONE_COLUMN)), first, batch_id
        )

    def _commit(
        self, rows: DataFrame, first: int, last: int, rebalance: bool = True
    ) -> None:
        folder = ScratchFolder(self.location, f"batches-{first}-{last}")
        rows = rows.selectExpr(
            "*", f"{self._slot} _slot", f"{self._slot} % {NUM_BUCKETS} _bucket"
        )
        for name, source in self._echoes.items():
            is_duplicate = col(name) == col(source)
            rows = rows.withColumns(
                {_duplicate_value_flag(name): is_duplicate, name: nullif(name, source)}
            )
        if rebalance:
            rows = rows.hint("rebalance", self._partition_by)
        (
            rows.sortWithinPartitions(self._partition_by, "_slot")
            .write.options(**_FILE_OPTIONS)
            .parquet(
                folder.location.path, mode="append", partitionBy=self._partition_by
            )
        )
        (folder.location / _COMMIT_MARKER).touch()
        self._written_here[folder.location.path] = folder

    def _folders(self) -> list[_BatchFolder]:
        matches = filter(
            None, map(_BATCH_FOLDER_PATTERN.fullmatch, self.location.names())
        )
        return [
            _BatchFolder(int(match[1]), int(match[2]), match[0]) for match in matches
        ]

    def _is_committed(self, folder: _BatchFolder) -> bool:
        return (self.location / folder.name / _COMMIT_MARKER).exists()

    def _current_folders(self, before: int | None) -> list[_BatchFolder]:
        """Return the fewest committed folders covering each batch below ``before`` exactly once."""
        selected = []
        for folder in sorted(self._folders(), key=lambda f: (-f.last, f.first)):
            if (before is None or folder.last < before) and self._is_committed(folder):
                selected.append(folder)
                before = folder.first
        return selected

    def _latest(
        self, folders: Sequence[_BatchFolder], filter_fn: Narrowing = _identity
    ) -> DataFrame:
        spark = self.location.spark
        if not folders:
            return create_empty_df(spark, self._stored_columns)
        layout_columns = {"_slot": "int", "_bucket": "int"}
        flag_columns = dict.fromkeys(
            map(_duplicate_value_flag, self._echoes), "boolean"
        )
        reader = spark.read.schema(
            to_ddl(self._stored_columns | flag_columns | layout_columns)
        )
        batch_dfs = (
            reader.parquet((self.location / folder.name).path) for folder in folders
        )
        df = reduce(DataFrame.unionByName, batch_dfs)
        for name, source in self._echoes.items():
            df = df.withColumn(
                name, expr(f"IF({_duplicate_value_flag(name)}, {source}, {name})")
            )
        df = filter_fn(df).select(*self._stored_columns)
        if len(folders) == 1:
            return df
        if self._rewrites is None or filter_fn is not _identity:
            return first_per_key(df, self.key, _LATEST_FIRST)
        updated_key_filter = KeyFilter(df.where(self._rewrites), self.key, lazy=True)
        latest_df = first_per_key(
            updated_key_filter.passing(df), self.key, _LATEST_FIRST
        )
        return latest_df.unionByName(updated_key_filter.failing(df))


def _duplicate_value_flag(column: str) -> str:
    """Return the flag column's name. Files without it read it as null and keep their own values."""
    return f"_{column}_is_echo"


def _build_slot_filter(slots: Sequence[int]) -> Column:
    """Build a pushdown predicate for the given slots and their buckets.

    Parquet checks a long IN list only by its min and max, so a moderately sized list is split
    into short ones.
    """
    chunks = (
        batched(slots, _MAX_IN_FILTER_VALUES)
        if len(slots) <= NUM_SLOTS // 8
        else [slots]
    )
    predicates = (f"_slot IN ({', '.join(map(str, chunk))})" for chunk in chunks)
    bucket_filter = col("_bucket").isin(*{slot % NUM_BUCKETS for slot in slots})
    return bucket_filter & expr(" OR ".join(["false", *predicates]))


def add_rekey_tombstones(rows: DataFrame, column: str) -> DataFrame:
    """Add a tombstone for the old key of each row whose key ``column`` has changed.

    The struct ``previous`` holds the column's stored value, and is null for a new row.
    """
    key_changed = f"previous IS NOT NULL AND NOT {column} <=> previous.{column}"
    key_values = expr(
        f"IF({key_changed}, array({column}, previous.{column}), array({column}))"
    )
    return (
        rows.select("*", posexplode(key_values).alias("_place", "_value"))
        .withColumns({column: col("_value"), TOMBSTONE_COLUMN: col("_place") > 0})
        .drop("_place", "_value")
    )
