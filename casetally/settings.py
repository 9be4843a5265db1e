"""Deployment settings: sources, time zone, status values, date windows, flags and prices."""

import tomllib
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from pathlib import Path
from typing import Protocol, Self
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, nullif

from casetally.functions import ColumnOrName, as_column, quoted
from casetally.functions.patterns import FLAGS, to_java_regex
from casetally.functions.text import trim_whitespace
from casetally.sources.tables import SourceTables

UNPRICED_MODALITY = "other"

STATUS_LISTS = (
    "authorized_statuses",
    "nar_statuses",
    "pending_statuses",
    "denied_statuses",
)
DASHBOARD_LISTS = (*STATUS_LISTS, "denial_comment_types", "unassigned_labels")
REPORT_LISTS = ("cancelled_statuses", "unworked_statuses", "excluded_assignees")


class Rules(Protocol):
    """The settings interface used by the dashboard queries.

    ``Settings`` applies one configuration to all tenants and compiles to literals.
    ``TenantSettings`` reads per-tenant configuration from tables. The same queries work with both.
    """

    def column(self, setting: str) -> Column:
        """Return a setting's value as a column expression, for use in ``apply``."""

    def lists(self, setting: str, label: ColumnOrName) -> Column:
        """Return whether a list setting contains the label, for use in ``apply``."""

    def apply(self, df: DataFrame, **columns: Column) -> DataFrame:
        """Add columns that depend on the settings of each row's ``org_id``."""

    def with_price(
        self, df: DataFrame, regimen: ColumnOrName = "regimen_name"
    ) -> DataFrame:
        """Add ``price_usd`` from the first matching rate rule, or 0 if none matches."""

    def tenants(self, log_df: DataFrame) -> DataFrame:
        """Return the distinct ``org_id`` values of the tenants to report on."""

    def widest(self, start_date: Column, end_date: Column) -> tuple[Column, Column]:
        """Return constant bounds that cover every tenant's date range, for scan pruning."""


@dataclass(frozen=True)
class RateRule:
    """A rate card entry: a regimen whose name matches ``pattern`` anywhere costs ``value_usd``."""

    modality: str
    pattern: str
    value_usd: int
    flags: str = "i"

    def __post_init__(self) -> None:
        if set(self.flags) - set(FLAGS):
            raise ValueError(f"flags must be among {FLAGS!r}, not {self.flags!r}")
        if not isinstance(self.value_usd, int):
            raise ValueError(f"prices are whole dollars, not {self.value_usd!r}")

    def hit(self, column_name: str) -> str:
        """Build SQL for a struct of ``modality`` and ``price_usd``, null unless the rule matches.

        ``column_name`` refers to a column prepared by ``normalize_regimen_name``.
        """
        regex = to_java_regex(quoted(self.pattern), quoted(self.flags))
        struct_sql = (
            f"({quoted(self.modality)} AS modality, {self.value_usd}L AS price_usd)"
        )
        return f"IF({column_name} RLIKE {regex}, {struct_sql}, NULL)"


# List prices per scan. The first matching rule applies, regardless of match position in the name.
DEFAULT_RATE_CARD = (
    RateRule("pet", r"pet", 5500),
    RateRule("mri", r"mri", 3000),
    RateRule("ct", r"\bct\b|computed tomography", 1000),
    RateRule("nuclear", r"\bnm\b|nuclear", 2000),
    RateRule("mammography", r"mammo", 300),
    RateRule("ultrasound", r"\bus\b|ultrasound", 300),
    RateRule("xray", r"x-?ray", 300),
)


def normalize_regimen_name(regimen: ColumnOrName) -> Column:
    """Trim a regimen name for rate matching. Blank names become null, so no rule matches them."""
    return nullif(trim_whitespace(regimen), lit(""))


@dataclass(frozen=True)
class Settings:
    """Global settings shared by all tenants.

    Status and label lists are lowercased but not trimmed. An empty list matches nothing.
    """

    time_zone: str = "Asia/Kolkata"
    sync_time: time = time(11, 0)
    morning_alert_time: time = time(9, 0)
    evening_alert_time: time = time(22, 0)
    tab_suffix: str = "summary"
    skip_weekends: bool = True
    require_cases: bool = True
    lookback_days: int = 30
    rolling_days: int = 30
    authorized_statuses: tuple[str, ...] = ("authorized",)
    nar_statuses: tuple[str, ...] = ("no_auth_required",)
    pending_statuses: tuple[str, ...] = ("pending",)
    denied_statuses: tuple[str, ...] = ("denied", "rejected")
    denial_comment_types: tuple[str, ...] = ("denial",)
    unassigned_labels: tuple[str, ...] = ("", "unassigned")
    cancelled_statuses: tuple[str, ...] = ("cancelled",)
    unworked_statuses: tuple[str, ...] = ("", "new")
    excluded_assignees: tuple[str, ...] = ("intake bot",)
    rate_card: tuple[RateRule, ...] = DEFAULT_RATE_CARD
    source: SourceTables = SourceTables()

    def __post_init__(self) -> None:
        try:
            ZoneInfo(self.time_zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ValueError(f"{self.time_zone!r} is not an IANA time zone") from error
        for name in DASHBOARD_LISTS + REPORT_LISTS:
            labels = getattr(self, name)
            if isinstance(labels, str):
                raise ValueError(f"{name} must be a list of words, not one text")
            object.__setattr__(self, name, tuple(label.lower() for label in labels))

    @classmethod
    def from_toml(cls, path: str | Path) -> Self:
        """Load settings from a TOML file, using defaults for missing keys."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        try:
            if "rate_card" in config:
                config["rate_card"] = tuple(
                    RateRule(**rule) for rule in config["rate_card"]
                )
            return cls(**config | {"source": SourceTables(**config.get("source", {}))})
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from error

    @property
    def approved_statuses(self) -> tuple[str, ...]:
        """Statuses that allow a scan to proceed: authorized or no authorization required."""
        return self.authorized_statuses + self.nar_statuses

    @property
    def decided_statuses(self) -> tuple[str, ...]:
        """Statuses that represent a payer decision: approved or denied."""
        return self.approved_statuses + self.denied_statuses

    def date_of(self, timestamp: datetime) -> date:
        """Return the date of a timestamp in the configured time zone."""
        return timestamp.astimezone(ZoneInfo(self.time_zone)).date()

    def instant_at(self, day: date, local_time: time) -> datetime:
        """Combine a date and a time into a timestamp in the configured time zone."""
        return datetime.combine(day, local_time, ZoneInfo(self.time_zone))

    def last_time_at(self, local_time: time, as_of: datetime) -> datetime:
        """Return the latest occurrence of ``local_time`` at or before ``as_of``."""
        candidate = self.instant_at(self.date_of(as_of), local_time)
        return candidate if candidate <= as_of else candidate - timedelta(days=1)

    def run_time_on(self, day: date) -> datetime:
        """Return the scheduled time of the daily sync on the given date."""
        return self.instant_at(day, self.sync_time)

    def last_due_day(self, as_of: datetime) -> date:
        """Return the date of the latest daily sync scheduled at or before ``as_of``."""
        return self.last_time_at(self.sync_time, as_of).date()

    def column(self, setting: str) -> Column:
        return lit(getattr(self, setting))

    def lists(self, setting: str, label: ColumnOrName) -> Column:
        return as_column(label).isin(*getattr(self, setting))

    def apply(self, df: DataFrame, **columns: Column) -> DataFrame:
        return df.withColumns(columns)

    def with_price(
        self, df: DataFrame, regimen: ColumnOrName = "regimen_name"
    ) -> DataFrame:
        """Add ``price_usd`` and ``modality`` from the first matching rate rule."""
        rule_exprs = [rule.hit("_name") for rule in self.rate_card]
        default_expr = f"('{UNPRICED_MODALITY}' AS modality, 0L AS price_usd)"
        return (
            df.withColumn("_name", normalize_regimen_name(regimen))
            .withColumn(
                "_hit", expr(f"coalesce({', '.join([*rule_exprs, default_expr])})")
            )
            .selectExpr("* EXCEPT (_name, _hit)", "_hit.*")
        )

    def tenants(self, log_df: DataFrame) -> DataFrame:
        return log_df.select("org_id").dropna().distinct()

    def widest(self, start_date: Column, end_date: Column) -> tuple[Column, Column]:
        return start_date, end_date


DEFAULT_SETTINGS = Settings()
