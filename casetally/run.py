"""Parameters of a report run: settings, run time, reporting period and tenants."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.functions.dates import date_literal
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import Table

# Default reporting period for the built-in reports.
FIRST_DAY = date(2026, 3, 1)
RUN_TIME = datetime(2026, 7, 6, 5, 30, tzinfo=UTC)


@dataclass(frozen=True)
class Run:
    """Context for a report covering ``first`` to ``last`` (by default, the local date of ``now``).

    All other dates and times a report needs are derived from these fields. If ``tenants`` is None,
    the run covers all tenants and also includes rows with no tenant.
    """

    settings: Settings = DEFAULT_SETTINGS
    now: datetime = RUN_TIME
    first: date = FIRST_DAY
    last: date | None = None
    tenants: tuple[str, ...] | None = None

    @property
    def today(self) -> date:
        return self.settings.date_of(self.now)

    @property
    def days(self) -> tuple[date, date]:
        return self.first, self.last or self.today

    @property
    def finished_days(self) -> tuple[date, date]:
        """The period's start and end dates, with the end capped at the day before the run."""
        return self.first, min(self.last or date.max, self.today - timedelta(days=1))

    @property
    def span(self) -> tuple[Column, Column]:
        """The period's start and end dates as literal columns."""
        return tuple(map(date_literal, self.days))

    @property
    def morning_alert(self) -> datetime:
        return self.settings.last_time_at(self.settings.morning_alert_time, self.now)

    @property
    def evening_alert(self) -> datetime:
        return self.settings.last_time_at(self.settings.evening_alert_time, self.now)

    @property
    def training_cutoff(self) -> datetime:
        """The start of the previous month. Models train on earlier data and score the rest."""
        previous_month = self.today.replace(day=1) - timedelta(days=1)
        return self.settings.instant_at(previous_month.replace(day=1), time())

    def logs(self, spark: SparkSession, data_dir: str) -> ChangeLogs:
        return self._own(ChangeLogs.read(spark, data_dir, self.settings.source))

    def streams(self, spark: SparkSession, data_dir: str) -> ChangeLogs:
        return self._own(ChangeLogs.stream(spark, data_dir, self.settings.source))

    def table(self, table: Table, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read a small auxiliary table, filtered to the run's tenants."""
        df = table.read(spark, data_dir)
        return (
            df if self.tenants is None else df.where(col("org_id").isin(*self.tenants))
        )

    def _own(self, logs: ChangeLogs) -> ChangeLogs:
        return logs if self.tenants is None else logs.for_tenants(self.tenants)
