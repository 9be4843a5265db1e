"""The dashboard summary table: plain Parquet, one row per tenant and day, partitioned by month."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.functions.dates import format_month
from casetally.sources.files import Location
from casetally.sources.scratch import ScratchFolder
from casetally.sources.tables import read_table_or_empty, replace_partitions

SUMMARY_COLUMNS = {
    "org_id": "string",
    "report_date": "date",
    "cases_added": "bigint",
    "unique_cases_added": "bigint",
    "allotted_cases_pct": "double",
    "non_allotted_mrns": "string",
    "authorized_count": "bigint",
    "nar_count": "bigint",
    "auth_pending_count": "bigint",
    "denial_count": "bigint",
    "first_pass_approval_rate_pct": "double",
    "denial_value_usd": "bigint",
    "total_scans_value_usd": "bigint",
    "last_updated": "timestamp",
    "month_label": "string",
}

# Dashboard columns in display order, mapped to their headers.
DISPLAY_HEADERS = {
    "report_date": "Report Date",
    "cases_added": "Cases Added",
    "unique_cases_added": "Unique Cases Added",
    "allotted_cases_pct": "Allotted Cases %",
    "non_allotted_mrns": "Non-Allotted MRNs",
    "authorized_count": "Authorized",
    "nar_count": "NAR",
    "auth_pending_count": "Auth Pending",
    "denial_count": "Denials",
    "first_pass_approval_rate_pct": "First Pass Approval %",
    "denial_value_usd": "Denial Value ($)",
    "total_scans_value_usd": "Total Scan Value ($)",
    "last_updated": "Last Updated",
}

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)

_STORED_COLUMNS = {**SUMMARY_COLUMNS, "month": "string"}
_KEY = ["org_id", "report_date"]


class SummaryTable:
    """A single-writer table that supports upserts by tenant and date. Rows are never deleted.

    Overwriting a month partition is not atomic, and it may hold the only copy of some rows. The
    incoming rows and the affected partitions are therefore staged in a write-ahead journal in the
    table's folder. If a run fails before the journal entry is complete, the table is unchanged; if
    it fails later, the next upsert finishes the write. Parquet readers ignore names that start
    with an underscore.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self._journal = self.location / "_journal"

    def read(self) -> DataFrame:
        """Read all rows, including journaled rows that an interrupted run did not publish."""
        df = self._rows_in(self.location)
        for entry in self._unpublished():
            df = _upsert_rows(df, self._merged_months(entry))
        return df.drop("month")

    def upsert(self, df: DataFrame, only_changed: bool = False) -> None:
        """Upsert rows by tenant and date, rewriting only the affected month partitions.

        With ``only_changed``, a row that differs from the stored one only in ``last_updated`` is
        skipped, so that column records when the metrics last changed.
        """
        self.recover()
        updates_df = df.select(
            *SUMMARY_COLUMNS, format_month("report_date").alias("month")
        )
        if not _list_month_partitions(self.location):
            # Skip the journal, since there is no existing data to protect.
            replace_partitions(updates_df, self.location.path, "month")
            return
        if only_changed:
            compare_cols = [name for name in _STORED_COLUMNS if name != "last_updated"]
            updates_df = updates_df.join(
                self._rows_in(self.location), compare_cols, "left_anti"
            )
        entry = ScratchFolder(self._journal, "upsert")
        if self._prepare(entry.location, updates_df):
            self._publish(entry.location)
        entry.remove()

    def recover(self) -> None:
        """Complete any upsert that was interrupted while overwriting partitions."""
        for entry in self._unpublished():
            self._publish(entry)

    def bookmark(self, name: str) -> datetime | None:
        """Return a recurring job's high-water mark for this table, or None before its first run."""
        epoch_micros = [
            int(marker) for marker in (self.location / "_bookmarks" / name).names()
        ]
        return EPOCH + max(epoch_micros) * MICROSECOND if epoch_micros else None

    def advance_bookmark(self, name: str, timestamp: datetime) -> None:
        """Record a job's progress after its rows are written. A bookmark never moves backward."""
        (
            self.location
            / "_bookmarks"
            / name
            / str((timestamp - EPOCH) // MICROSECOND)
        ).touch()

    def _rows_in(self, location: Location) -> DataFrame:
        return read_table_or_empty(self.spark, location.path, _STORED_COLUMNS)

    def _prepare(self, entry: Location, updates_df: DataFrame) -> bool:
        """Journal the updates and the partitions they affect. Return False if there are none."""
        replace_partitions(updates_df, (entry / "fresh").path, "month")
        months = _list_month_partitions(entry / "fresh")
        if months:
            existing_df = self._rows_in(self.location).where(col("month").isin(months))
            existing_df.write.parquet((entry / "stored").path)
            (entry / "complete").touch()
        return bool(months)

    def _unpublished(self) -> list[Location]:
        entries = (self._journal / name for name in self._journal.names())
        return [
            e
            for e in entries
            if (e / "complete").exists() and not (e / "published").exists()
        ]

    def _merged_months(self, entry: Location) -> DataFrame:
        return _upsert_rows(
            self._rows_in(entry / "stored"), self._rows_in(entry / "fresh")
        )

    def _publish(self, entry: Location) -> None:
        replace_partitions(self._merged_months(entry), self.location.path, "month")
        (entry / "published").touch()


def _list_month_partitions(location: Location) -> list[str]:
    return [
        name.removeprefix("month=")
        for name in location.names()
        if name.startswith("month=")
    ]


def _upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    return existing_df.join(updates_df, _KEY, "left_anti").unionByName(updates_df)
