"""Scratch storage for intermediate results that must survive executor loss.

Results are written under the shared folder set by ``spark.checkpoint.dir``. Only folders created
by this module, each with a unique random name, are ever deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from casetally.session import default_conf
from casetally.sources.files import Location
from casetally.sources.tables import store

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 16 << 20


class ScratchFolder:
    """A uniquely named folder created by the current run, which can therefore safely delete it."""

    def __init__(self, parent: Location, purpose: str) -> None:
        self.location = parent / f"{purpose}-{uuid.uuid4().hex}"
        self._system, self._path = self.location.resolve()
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def get_shared_root(spark: SparkSession) -> Location:
    """Return the folder shared by all executors. Only local mode falls back to the temp folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return Location(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Location(spark, Path(tempfile.gettempdir()).as_uri())


_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's scratch space on exit. Required in long-running applications."""
    with ExitStack() as stack:
        stack.callback(_scope.reset, _scope.set(stack))
        yield


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return an unused path in shared storage, deleted when the scope or application exits."""
    folder = ScratchFolder(get_shared_root(spark), "casetally")
    if scope := _scope.get():
        scope.callback(folder.remove)
    else:
        folder.remove_at_exit()
    return (folder.location / purpose).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage."""
    return store(rows, scratch_path(rows.sparkSession, "rows"))


def materialize_and_check_size(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Return the materialized DataFrame and whether it is small enough to broadcast."""
    spark = rows.sparkSession
    path = scratch_path(spark, "lookup")
    materialized_df = store(rows, path)
    within_byte_limit = Location(spark, path).size() <= MAX_BROADCAST_BYTES
    return (
        materialized_df,
        within_byte_limit and materialized_df.count() <= MAX_BROADCAST_ROWS,
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a join input and add a broadcast hint if it is within the size limits.

    Otherwise the join shuffles, and adaptive query execution splits the skewed partitions of
    large tenants.
    """
    materialized_df, can_broadcast = materialize_and_check_size(rows)
    return broadcast(materialized_df) if can_broadcast else materialized_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block and unpersist it on exit.

    The cache is populated eagerly, so joins against it are planned using its actual size.
    Lineage is preserved, so lost partitions are recomputed.
    """
    # Without this setting, even a small DataFrame keeps one cached partition per shuffle partition.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with default_conf(rows.sparkSession, coalesce_conf):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
