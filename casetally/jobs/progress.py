"""Checkpoints that track a summary table's freshness for the next incremental refresh."""

from dataclasses import dataclass
from datetime import date, datetime
from typing import Self

from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from casetally.sources.logs import ChangeLogs
from casetally.sources.summary_table import EPOCH, MICROSECOND, SummaryTable
from casetally.sources.tables import LOGS

_FOLDER = "_progress"


@dataclass(frozen=True)
class Progress:
    """Checkpoint for days ``first`` to ``last``, with each log's high-water mark in ``applied``.

    The checkpoint is encoded in the name of an empty marker file, so it is written atomically.
    """

    first: date
    last: date
    applied: dict[str, datetime]

    @classmethod
    def through(cls, logs: ChangeLogs, first: date, last: date) -> Self:
        """Build the checkpoint to record once the date range is recomputed from these logs."""
        high_water_marks_df = (
            logs.stacked().groupBy("log_name").agg(unix_micros(F.max("ingested_at")))
        )
        return cls(
            first,
            last,
            {
                name: EPOCH + micros * MICROSECOND
                for name, micros in high_water_marks_df.collect()
            },
        )

    @classmethod
    def best_for(cls, table: SummaryTable, first: date, last: date) -> Self | None:
        """Return the checkpoint that overlaps the range most, preferring the latest on ties."""

        def count_overlap_days(checkpoint: Self) -> int:
            return (min(checkpoint.last, last) - max(checkpoint.first, first)).days + 1

        def sort_key(checkpoint: Self) -> tuple:
            return count_overlap_days(checkpoint), sorted(
                checkpoint.applied.values(), reverse=True
            )

        checkpoints = map(cls._parse, (table.location / _FOLDER).names())
        return max(
            (
                checkpoint
                for checkpoint in checkpoints
                if count_overlap_days(checkpoint) > 0
            ),
            key=sort_key,
            default=None,
        )

    def record(self, table: SummaryTable) -> None:
        """Save the checkpoint. Call after writing the rows, so an interrupted run is reprocessed."""
        micros_by_log = {
            name: (timestamp - EPOCH) // MICROSECOND
            for name, timestamp in self.applied.items()
        }
        fields = [
            self.first,
            self.last,
            *(micros_by_log.get(log.name, "") for log in LOGS),
        ]
        (table.location / _FOLDER / "_".join(map(str, fields))).touch()

    @classmethod
    def _parse(cls, filename: str) -> Self:
        first, last, *micros_fields = filename.split("_")
        high_water_marks = zip(LOGS, micros_fields, strict=True)
        applied = {
            log.name: EPOCH + int(micros) * MICROSECOND
            for log, micros in high_water_marks
            if micros
        }
        return cls(date.fromisoformat(first), date.fromisoformat(last), applied)
