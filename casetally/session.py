"""Helpers for creating and configuring a SparkSession and running independent jobs concurrently."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only improve performance; results are the same under any configuration.
RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    # Unlike the legacy INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One sync generates more classes than the default cache holds, and streams repeat their plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A log takes ten times its file size in memory, so sorting a default 128 MB split spills to disk.
SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
MIN_INITIAL_PARTITIONS = 512


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("casetally")
    if master:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def default_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the entries of ``conf`` that are not already set on the session."""
    unset_keys = [key for key in conf if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, conf[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def with_shuffle_partitions(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Temporarily override the number of shuffle partitions."""
    original_partitions = get_shuffle_partitions(spark)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        yield
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily use input splits and shuffle partitions small enough for a full-history run.

    Adaptive query execution coalesces the shuffle partitions that turn out to be small.
    """
    partitions = max(get_shuffle_partitions(spark), MIN_INITIAL_PARTITIONS)
    conf = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.files.openCostInBytes": "512k",
    }
    return default_conf(spark, SMALL_SPLITS_CONF | conf)


def run_concurrently[T, R](
    spark: SparkSession, job: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run one Spark job per item concurrently, so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
