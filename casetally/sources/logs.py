"""A container for the four change logs that jobs take as input."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import cache, reduce
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from casetally.operators.versions import is_delete, get_live_records, filter_keyed_rows
from casetally.sources.tables import (
    COMMENT_LOG,
    DEMOGRAPHICS_LOG,
    LOGS,
    ORDER_LOG,
    STATUS_LOG,
    Narrowing,
    SourceTables,
    Table,
)

# Composite key of a record in a union of several logs; see ChangeLogs.stacked.
STACKED_RECORD_KEY = ("record_id", "org_id", "log_name")

BATCH_BYTES = 256 << 30


class ChangeLogs:
    """The order, status, demographics and comment logs, as batch or streaming DataFrames.

    Logs are loaded lazily, so a job reads only those it needs. Each schema is validated on load,
    and an invalid one raises ``SchemaError``. ``is_snapshot`` declares that each record has at most
    one row, so deduplication can be skipped. ``is_whole`` is false when some records are filtered
    out. For streams, ``backlog`` returns the bytes that the first batch reads from the loaded logs.
    """

    def __init__(
        self,
        load: Callable[[Table], DataFrame],
        is_snapshot: bool = False,
        is_whole: bool = True,
        load_some: Callable[[Table, Narrowing], DataFrame] | None = None,
        backlog: Callable[[], int] = lambda: 0,
    ) -> None:
        self._load = cache(load)
        self._load_some = load_some
        self.is_snapshot = is_snapshot
        self.is_whole = is_whole
        self.backlog = backlog

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, source: SourceTables = SourceTables()
    ) -> Self:
        """Read the logs from a data folder."""
        return cls(lambda log: source.read(log, spark, folder))

    @classmethod
    def of(
        cls,
        orders: DataFrame,
        statuses: DataFrame,
        demographics: DataFrame,
        comments: DataFrame,
    ) -> Self:
        """Wrap DataFrames, such as catalog tables. Raises ``SchemaError`` on an invalid schema."""
        dfs = (orders, statuses, demographics, comments)
        validated_dfs = {
            log: log.conform(df) for log, df in zip(LOGS, dfs, strict=True)
        }
        return cls(validated_dfs.__getitem__)

    @classmethod
    def stream(
        cls,
        spark: SparkSession,
        folder: str,
        source: SourceTables = SourceTables(),
        batch_bytes: int = BATCH_BYTES,
    ) -> Self:
        """Stream new files from each log in a data folder, up to ``batch_bytes`` per trigger."""
        loaded_logs = []

        def load_stream(log: Table) -> DataFrame:
            loaded_logs.append(log)
            return source.stream(log, spark, folder, maxBytesPerTrigger=batch_bytes)

        def get_backlog_bytes() -> int:
            return sum(
                min(source.size(log, spark, folder), batch_bytes) for log in loaded_logs
            )

        return cls(load_stream, backlog=get_backlog_bytes)

    @classmethod
    def unstack(cls, df: DataFrame, is_snapshot: bool = False) -> Self:
        """Split the output of ``stacked`` back into individual logs."""

        def load(log: Table) -> DataFrame:
            non_key_cols = [
                name for name in log.columns if name != log.key and name in df.columns
            ]
            log_df = df.where(col("log_name") == log.name)
            return log_df.select(col("record_id").alias(log.key), *non_key_cols)

        return cls(load, is_snapshot)

    def __getitem__(self, log: Table) -> DataFrame:
        return self._load(log)

    @property
    def orders(self) -> DataFrame:
        return self[ORDER_LOG]

    @property
    def statuses(self) -> DataFrame:
        return self[STATUS_LOG]

    @property
    def demographics(self) -> DataFrame:
        return self[DEMOGRAPHICS_LOG]

    @property
    def comments(self) -> DataFrame:
        return self[COMMENT_LOG]

    def live(self, log: Table) -> DataFrame:
        """Return the latest version of each record in a log, excluding deleted records."""
        if self.is_snapshot:
            return filter_keyed_rows(self[log]).where(~is_delete())
        return get_live_records(self[log], [log.key, "org_id"])

    def where(self, condition: Column) -> Self:
        """Filter every log by a condition on the columns that all logs share."""
        return self._filtered(condition, is_whole=False)

    def _filtered(self, condition: Column, is_whole: bool) -> Self:
        return type(self)(
            lambda log: self[log].where(condition),
            self.is_snapshot,
            is_whole,
            lambda log, filter_fn: self.of_orders(log, filter_fn).where(condition),
            self.backlog,
        )

    def of_orders(self, log: Table, filter_fn: Narrowing) -> DataFrame:
        """Apply an order-level filter to a log, pushing it down to storage where supported."""
        return (
            self._load_some(log, filter_fn) if self._load_some else filter_fn(self[log])
        )

    def for_tenants(self, org_ids: Iterable[str] | None = None) -> Self:
        """Filter to the given tenants, or by default to rows with a non-null ``org_id``.

        The filter is pushed down to the scan, so it applies before deduplication: a row with a
        different or null ``org_id`` can never supersede this tenant's record.
        """
        if org_ids is None:
            return self._filtered(isnotnull("org_id"), self.is_whole)
        return self.where(col("org_id").isin(list(org_ids)))

    def require_history(self) -> None:
        """Reject snapshots, which would give incorrect results in jobs that need history."""
        if self.is_snapshot:
            raise ValueError(
                "this job needs the change logs; a snapshot has no earlier versions"
            )

    def arrived_by(self, as_of: datetime) -> Self:
        """Return a point-in-time view of the logs: rows ingested at or before ``as_of``."""
        self.require_history()
        return self._filtered(col("ingested_at") <= lit(as_of), self.is_whole)

    def split_by_arrival(self, boundaries: Sequence[datetime]) -> list[Self]:
        """Split the logs into batches by ingestion time. Boundary rows go to the later batch."""
        since = [
            lit(True),
            *(col("ingested_at") >= ts for ts in boundaries),
            lit(False),
        ]
        return [
            self.where(since_start & ~since_end)
            for since_start, since_end in pairwise(since)
        ]

    def stacked(self, logs: Sequence[Table] = LOGS) -> DataFrame:
        """Union several logs into one DataFrame, adding ``log_name`` and ``record_id`` columns."""
        log_dfs = (
            self[log].withColumns(
                {"log_name": lit(log.name), "record_id": col(log.key)}
            )
            for log in logs
        )
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), log_dfs
        )
