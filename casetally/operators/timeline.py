"""Ordered window functions that stay parallel under data skew.

A Spark window sends all rows of a key to one task. A ``Timeline`` splits each hot key into
consecutive chunks and evaluates the window per chunk. Values needed from other chunks (their last
value, sum or minimum) are computed on one summary row per chunk and joined back. The result does
not depend on the chunk boundaries. Non-skewed keys use a regular window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from casetally.functions import ColumnOrName
from casetally.operators.skew import find_hot_keys
from casetally.session import get_shuffle_partitions
from casetally.sources.scratch import materialize

# Limits the size of this module's only broadcast, which has one row per chunk.
MAX_CHUNKS = 32_768
_CHUNKS_PER_PARTITION = 4


@dataclass(frozen=True)
class WindowFrames:
    """Window specs that share the same partition and sort columns."""

    key: tuple[str, ...]
    order: tuple[str, ...]

    @property
    def ordered(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*self.order)

    @property
    def backwards(self) -> WindowSpec:
        return Window.partitionBy(*self.key).orderBy(*map(desc, self.order))

    @property
    def so_far(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, 0)

    @property
    def earlier(self) -> WindowSpec:
        return self.ordered.rowsBetween(Window.unboundedPreceding, -1)

    @property
    def whole(self) -> WindowSpec:
        return self.ordered.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )

    @property
    def later(self) -> WindowSpec:
        """All following rows. Sorts descending, as unbounded following frames are quadratic."""
        return self.backwards.rowsBetween(Window.unboundedPreceding, -1)


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into steps for chunked evaluation."""

    # Evaluates the function within one chunk.
    within: Callable[[WindowFrames], Column]
    # Aggregates a chunk into the summary that other chunks need, given the rows' sort key.
    summary: Callable[[Column], Column]
    # Computes the other chunks' contribution with a window over their summaries.
    across: Callable[[Column, WindowFrames], Column]
    # Combines the chunk-local value with that contribution into the final result.
    combine: Callable[[Column, Column], Column]


def previous(*columns: ColumnOrName) -> ChunkedWindowFunction:
    """Return the previous row's columns as a struct (lag), or null for the first row."""
    value = struct(*columns)
    return ChunkedWindowFunction(
        within=lambda frames: lag(value).over(frames.ordered),
        summary=lambda sort_key: max_by(value, sort_key),
        across=lambda chunk_last, frames: lag(chunk_last).over(frames.ordered),
        combine=coalesce,
    )


def following(*columns: ColumnOrName) -> ChunkedWindowFunction:
    """Return the next row's columns as a struct (lead), or null for the last row."""
    value = struct(*columns)
    return ChunkedWindowFunction(
        within=lambda frames: lead(value).over(frames.ordered),
        summary=lambda sort_key: min_by(value, sort_key),
        across=lambda chunk_first, frames: lead(chunk_first).over(frames.ordered),
        combine=coalesce,
    )


def running_sum(amount: ColumnOrName) -> ChunkedWindowFunction:
    """Return the sum of a non-null amount up to and including the current row."""
    return ChunkedWindowFunction(
        within=lambda frames: F.sum(amount).over(frames.so_far),
        summary=lambda _: F.sum(amount),
        across=lambda chunk_sum, frames: F.sum(chunk_sum).over(frames.so_far)
        - chunk_sum,
        combine=lambda local_sum, preceding_sum: local_sum + preceding_sum,
    )


def running_max(value: ColumnOrName) -> ChunkedWindowFunction:
    """Return the maximum non-null value up to and including the current row."""
    return ChunkedWindowFunction(
        within=lambda frames: F.max(value).over(frames.so_far),
        summary=lambda _: F.max(value),
        across=lambda chunk_max, frames: F.max(chunk_max).over(frames.earlier),
        combine=greatest,
    )


def row_number() -> ChunkedWindowFunction:
    """Return the 1-based row number within each key."""
    return running_sum(lit(1))


def total(amount: ColumnOrName) -> ChunkedWindowFunction:
    """Return the sum of a non-null amount over all rows of the key."""
    return ChunkedWindowFunction(
        within=lambda frames: F.sum(amount).over(frames.whole),
        summary=lambda _: F.sum(amount),
        across=lambda chunk_sum, frames: F.sum(chunk_sum).over(frames.whole)
        - chunk_sum,
        combine=lambda local_sum, other_chunks_sum: local_sum + other_chunks_sum,
    )


def partition_min(value: ColumnOrName) -> ChunkedWindowFunction:
    """Return the minimum non-null value over all rows of the key."""
    return ChunkedWindowFunction(
        within=lambda frames: F.min(value).over(frames.whole),
        summary=lambda _: F.min(value),
        across=lambda chunk_min, frames: F.min(chunk_min).over(frames.whole),
        combine=least,
    )


def following_min(value: ColumnOrName) -> ChunkedWindowFunction:
    """Return the minimum non-null value over the rows after the current row."""
    return ChunkedWindowFunction(
        within=lambda frames: F.min(value).over(frames.later),
        summary=lambda _: F.min(value),
        across=lambda chunk_min, frames: F.min(chunk_min).over(frames.later),
        combine=least,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by key and ordered ascending, nulls first, for skew-aware windowing."""

    frames: WindowFrames
    # ``whole`` holds non-skewed keys; ``pieces`` holds hot keys, with the chunk ID in ``_piece``.
    whole: DataFrame
    pieces: DataFrame | None = None

    @classmethod
    def of(
        cls, df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Self:
        """Build a timeline from a computed DataFrame, materializing it once before sampling."""
        frames = WindowFrames(tuple(key_cols), tuple(order_cols))
        df = materialize(df)
        if hot_keys := find_hot_keys(df, key_cols):
            is_hot = hot_keys.matches()
            return cls(
                frames, df.where(~is_hot), _assign_chunks(df.where(is_hot), frames)
            )
        return cls(frames, df)

    @classmethod
    def of_repeating(
        cls,
        df: DataFrame,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        backwards: bool = False,
    ) -> Self:
        """Build a deduplicated timeline from stored rows, assuming tied rows are duplicates.

        Deduplicating ``backwards`` gives the same rows and saves a sort in ``following_min``.
        """
        frames = WindowFrames(tuple(key_cols), tuple(order_cols))
        chunked = None
        if hot_keys := find_hot_keys(df, key_cols):
            # Range partitioning cannot split duplicates, so aggregate them before any shuffle.
            chunked = _assign_chunks(df.where(hot_keys.matches()).distinct(), frames)
            df = df.where(~hot_keys.matches())
        sort_key = struct(*order_cols)
        window = frames.backwards if backwards else frames.ordered
        is_duplicate = lag(sort_key).over(window).eqNullSafe(sort_key)
        non_skewed = (
            df.withColumn("_copy", is_duplicate).where("NOT _copy").drop("_copy")
        )
        return cls(frames, non_skewed, chunked)

    @property
    def is_split(self) -> bool:
        return self.pieces is not None

    @property
    def rows(self) -> DataFrame:
        return (
            self.whole.unionByName(self.pieces.drop("_piece"))
            if self.is_split
            else self.whole
        )

    def where(self, condition: Column) -> Self:
        """Filter rows without a new shuffle. Functions added later see only the remaining rows."""
        chunked = self.pieces.where(condition) if self.is_split else None
        return replace(self, whole=self.whole.where(condition), pieces=chunked)

    def add(self, **functions: ChunkedWindowFunction) -> Self:
        """Add one column for each window function."""
        columns = {
            name: function.within(self.frames) for name, function in functions.items()
        }
        chunked = (
            _apply_chunked_windows(self.pieces, self.frames, functions)
            if self.is_split
            else None
        )
        return replace(self, whole=self.whole.withColumns(columns), pieces=chunked)


def _assign_chunks(df: DataFrame, frames: WindowFrames) -> DataFrame:
    """Range-partition rows into numbered chunks of roughly equal size.

    Spark samples to pick the range boundaries, so the result is materialized to keep them stable.
    """
    num_chunks = min(
        _CHUNKS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_CHUNKS
    )
    partitioned = df.repartitionByRange(num_chunks, *frames.key, *frames.order)
    return materialize(partitioned.withColumn("_piece", spark_partition_id()))


def _apply_chunked_windows(
    df: DataFrame, frames: WindowFrames, functions: dict[str, ChunkedWindowFunction]
) -> DataFrame:
    chunk_frames = WindowFrames((*frames.key, "_piece"), frames.order)
    summary_frames = WindowFrames(frames.key, ("_piece",))
    sort_key = struct(*frames.order)
    contributions = (
        df.groupBy(*chunk_frames.key)
        .agg(*(f.summary(sort_key).alias(name) for name, f in functions.items()))
        .withColumns(
            {name: f.across(col(name), summary_frames) for name, f in functions.items()}
        )
        .select(struct("*").alias("_other"))
    )
    join_condition = [
        col(name).eqNullSafe(col(f"_other.{name}")) for name in chunk_frames.key
    ]
    return (
        df.withColumns({name: f.within(chunk_frames) for name, f in functions.items()})
        .join(broadcast(contributions), join_condition, "left")
        .withColumns(
            {
                name: f.combine(col(name), col(f"_other.{name}"))
                for name, f in functions.items()
            }
        )
        .drop("_other")
    )
