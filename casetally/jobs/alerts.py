"""Write daily alerts to an outbox for downstream delivery."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from casetally.functions.dates import utc_date
from casetally.plans.alerts import AlertTrigger, notices
from casetally.settings import DEFAULT_SETTINGS, Rules, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.tables import read_table_or_empty

_KEY = {"org_id": "string", "alert": "string", "fired_at": "timestamp"}
_COLUMNS = _KEY | dict.fromkeys(["orders", "unassigned", "value_usd"], "bigint")


def build_alert_schedule(
    first: date, last: date, settings: Settings = DEFAULT_SETTINGS
) -> list[AlertTrigger]:
    """Build the triggers for a date range: two each weekday morning and one every evening."""
    triggers = []
    for day in (
        first + timedelta(days=offset) for offset in range((last - first).days + 1)
    ):
        if day.weekday() < 5:
            morning = settings.instant_at(day, settings.morning_alert_time)
            triggers += [
                AlertTrigger("open", morning),
                AlertTrigger("uncovered", morning),
            ]
        triggers.append(
            AlertTrigger(
                "unworked", settings.instant_at(day, settings.evening_alert_time)
            )
        )
    return triggers


def get_due_triggers(
    first: date, now: datetime, settings: Settings = DEFAULT_SETTINGS
) -> list[AlertTrigger]:
    """Return the triggers scheduled from ``first`` up to and including ``now``."""
    return [
        trigger
        for trigger in build_alert_schedule(first, settings.date_of(now), settings)
        if trigger.at <= now
    ]


class AlertOutbox:
    """One notification per tenant, alert and trigger, partitioned by UTC date. Single writer only."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        return self._stored().select(*_COLUMNS)

    def fire(
        self,
        logs: ChangeLogs,
        triggers: list[AlertTrigger],
        rules: Rules = DEFAULT_SETTINGS,
    ) -> None:
        """Append new notifications. Existing ones may have been sent, so they are left as is."""
        if not triggers:
            return
        first, last = (
            utc_date(lit(agg_fn(trigger.at for trigger in triggers)))
            for agg_fn in (min, max)
        )
        existing_df = self._stored().where(col("day").between(first, last))
        (
            notices(logs, triggers, rules)
            .join(existing_df, list(_KEY), "left_anti")
            .select(*_COLUMNS, utc_date("fired_at").alias("day"))
            .hint("rebalance", "day")
            .write.parquet(self.path, mode="append", partitionBy="day")
        )

    def _stored(self) -> DataFrame:
        return read_table_or_empty(self.spark, self.path, _COLUMNS | {"day": "date"})
