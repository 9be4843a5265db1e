"""Distributed prefix sums over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from casetally.llm.columns import with_lookup
from casetally.sources.scratch import broadcast_if_small, materialize


def with_prefix_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Column,
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the exclusive prefix sum of ``value`` within each group. ``order_by`` must have no ties.

    Range partitioning splits large groups across consecutive partitions. Each partition is summed
    locally and offset by the totals of the preceding ones, so a task processes either one partition
    or one row per partition. The sorted rows are materialized first because both steps must see the
    same partition boundaries, even after an executor is lost.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_cols, order_by)
        .sortWithinPartitions(*group_cols, order_by)
        .withColumn("range", spark_partition_id())
    )
    partition_cols = [*group_cols, "range"]
    totals = partitioned.groupBy(*partition_cols).agg(F.sum(value).alias("total"))
    offsets = totals.select(
        *partition_cols,
        _exclusive_prefix_sum(col("total"), group_cols, col("range")).alias("sum")
    )
    return with_lookup(
        partitioned.withColumn(
            output_col, _exclusive_prefix_sum(value, partition_cols, order_by)
        ),
        broadcast_if_small(offsets),
        {column: col(column) for column in partition_cols},
        lambda offset: {output_col: col(output_col) + offset["sum"]},
    ).drop("range")


def _exclusive_prefix_sum(
    value: Column, group_cols: Sequence[str], order_by: Column
) -> Column:
    cumulative_window = (
        Window.partitionBy(*group_cols)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(cumulative_window) - value
