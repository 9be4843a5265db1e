"""Hot key detection and skew-aware joins.

Adaptive query execution cannot split the nullable side of an outer join, or a join that reuses an
existing partitioning. Both limits apply to the joins from orders to their child records, so hot
keys are detected by sampling and handled with broadcasting or salting. The sample affects only
performance, never the result. Without hot keys, these are regular joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    lit,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
    xxhash64,
)

from casetally.session import get_shuffle_partitions

# Minimum row count for a hot key. Smaller keys are not worth splitting.
HOT_KEY_ROWS_CONF = "spark.casetally.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000

MAX_SALTS = 2048

_SAMPLED_ROWS_PER_HOT_KEY = 50


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the most frequent values of the ``key`` columns."""

    key: tuple[str, ...]
    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def matches(self) -> Column:
        """Return whether a row has a hot key. A hash collision only causes an unneeded split."""
        return xxhash64(*self.key).isin(*self.hashes)


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> HotKeys:
    """Find keys that reach both the hot key threshold and the average shuffle partition size.

    There can be no more hot keys than partitions, which bounds the size of related broadcasts.
    Runs one job, which reads only the key columns and shuffles only a sample.
    """
    spark = df.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    min_rows = int(spark.conf.get(HOT_KEY_ROWS_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / min_rows)
    sample = df.select(xxhash64(*key_cols).alias("hash")).sample(fraction, seed=0)
    candidates = (
        sample.rollup("hash").count().where(col("count") >= min_rows * fraction)
    )
    counts = dict(candidates.orderBy(desc("count")).take(num_partitions + 1))
    # The rollup row with a null hash holds the total sample size.
    threshold = counts.pop(None, 0) / num_partitions
    return HotKeys(
        tuple(key_cols),
        tuple(key_hash for key_hash, count in counts.items() if count >= threshold),
    )


def join_parent(
    children: DataFrame, parents: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join children to parents (many-to-one) on ``hot_keys.key``, with an inner or left join.

    Parents of hot keys, one row per key, are broadcast to avoid shuffling their children.
    """
    join_keys = list(hot_keys.key)
    if not hot_keys:
        return children.join(parents.hint("merge"), join_keys, how)
    is_hot = hot_keys.matches()
    non_skewed = children.where(~is_hot).join(parents.hint("merge"), join_keys, how)
    return non_skewed.union(
        children.where(is_hot).join(broadcast(parents.where(is_hot)), join_keys, how)
    )


def fan_out(
    parents: DataFrame, children: DataFrame, hot_keys: HotKeys, child_id_col: str
) -> DataFrame:
    """Left join parents to children (one-to-many) on ``hot_keys.key``, salting hot keys.

    ``is_primary`` marks exactly one row per parent, to avoid double counting its amounts.
    """
    join_keys = list(hot_keys.key)
    is_first_replica = lit(True)
    if hot_keys:
        # Use a deterministic salt so that a retried task sends each child to the same partition.
        num_salts = min(4 * get_shuffle_partitions(children.sparkSession), MAX_SALTS)
        salt = when(
            hot_keys.matches(), pmod(F.hash(child_id_col), lit(num_salts))
        ).otherwise(0)
        children = children.withColumn("_salt", salt)
        # Replicate a hot parent only for the salts its children use. An unmatched replica would
        # look like a parent with no children.
        used_salts = (
            children.where(hot_keys.matches())
            .groupBy(join_keys)
            .agg(collect_set("_salt").alias("_used"))
        )
        salts = coalesce(sort_array("_used"), array(lit(0)))
        parents = parents.join(broadcast(used_salts), join_keys, "left").select(
            *parents.columns, posexplode(salts).alias("_copy", "_salt")
        )
        join_keys = [*join_keys, "_salt"]
        is_first_replica = col("_copy") == 0
    child_rank = row_number().over(Window.partitionBy(join_keys).orderBy(child_id_col))
    return (
        parents.join(
            children.withColumn("_sibling", child_rank).hint("merge"), join_keys, "left"
        )
        .withColumn(
            "is_primary", is_first_replica & (coalesce("_sibling", lit(1)) == 1)
        )
        .drop("_salt", "_copy", "_sibling")
    )
