"""Bootstrap a dashboard from an existing feed: backfill its history, then stream new changes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.functions.dates import date_literal
from casetally.jobs import sync
from casetally.session import use_small_partitions
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.streaming.dashboard import DashboardStream

_HISTORY_LOADED_MARKER = "history_loaded"
# The history is written as batch 0 of the job's tables, so streaming batch IDs are offset by 1.
_HISTORY_BATCH_ID = 0


class OnboardedDashboard(DashboardStream):
    """A dashboard for the dates ``first`` to ``last``, backfilled and then updated by streaming."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first: date,
        last: date = date.max,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder, settings)
        self.first, self.last = first, last

    def load_history(self, logs: ChangeLogs, cutover: datetime) -> None:
        """Backfill from the rows ingested up to the cutover and seed the stream's state.

        This is a no-op once the history is loaded, so it is safe to call on restart.
        """
        if self.summary.bookmark(_HISTORY_LOADED_MARKER):
            return
        history = logs.arrived_by(cutover)
        with use_small_partitions(self.spark):
            self._merge_records(super().changes(history), _HISTORY_BATCH_ID)
            self._rebuild_cases(_HISTORY_BATCH_ID)
        # If empty days are published, cap the range so an open end is not zero-filled indefinitely.
        end_date = self.last
        if not self.settings.require_cases:
            end_date = min(end_date, self.settings.date_of(cutover))
        cases = self.cases.read()
        sync.backfill(
            history, self.summary, cutover, self.first, end_date, self.settings, cases
        )
        self.summary.advance_bookmark(_HISTORY_LOADED_MARKER, cutover)

    def changes(self, logs: ChangeLogs) -> DataFrame:
        cutover = self.summary.bookmark(_HISTORY_LOADED_MARKER)
        if cutover is None:
            raise ValueError("load the history before starting the stream")
        return super().changes(logs.where(col("ingested_at") > cutover))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        super().apply(batch, _HISTORY_BATCH_ID + 1 + batch_id)

    def _restated_days(self, batch_id: int) -> DataFrame:
        in_range = col("report_date").between(
            date_literal(self.first), date_literal(self.last)
        )
        return super()._restated_days(batch_id).where(in_range)
