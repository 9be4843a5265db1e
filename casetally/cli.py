"""The command line, for people and for schedulers. A failed job exits with a non-zero status."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from casetally.jobs import sync
from casetally.jobs.alerts import AlertOutbox, get_due_triggers
from casetally.jobs.incremental import refresh_changed
from casetally.jobs.landing import LandingStore, compact_logs
from casetally.jobs.sheet_import import import_sheets
from casetally.jobs.snapshots import SnapshotStore
from casetally.queries import discover_reports
from casetally.run import Run
from casetally.session import build_session
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.csv_export import export_csv
from casetally.sources.files import Location
from casetally.sources.logs import BATCH_BYTES, ChangeLogs
from casetally.sources.summary_table import SummaryTable
from casetally.sources.tables import RATE_RULES, SHEET_ROWS, TENANT_SETTINGS
from casetally.streaming.activity import HourlyChanges, WorkSessions
from casetally.streaming.dashboard import DashboardStream
from casetally.streaming.denials import DenialAlerts, UndocumentedDenials
from casetally.streaming.onboarding import OnboardedDashboard
from casetally.streaming.orders import AssignmentBreaches, CurrentOrders, StatusCounts
from casetally.tenant_settings import TenantSettings

STREAMS = {
    "dashboard": DashboardStream,
    "current-orders": CurrentOrders,
    "status-counts": StatusCounts,
    "hourly-changes": HourlyChanges,
    "denial-alerts": DenialAlerts,
    "undocumented-denials": UndocumentedDenials,
    "assignment-breaches": AssignmentBreaches,
    "work-sessions": WorkSessions,
}

REPORT_PERIOD = timedelta(weeks=18)


def instant(text: str) -> datetime:
    """A time in ISO form, taken as UTC if it names no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTIONS = {
    "--data": {"required": True, "help": "folder that holds the input tables"},
    "--table": {"required": True, "help": "folder of the summary table"},
    "--output": {"required": True, "help": "folder to write to"},
    "--settings": {"help": "TOML file with the settings that differ from the defaults"},
    "--snapshots": {
        "action": "store_true",
        "help": "the data folder is the output of merge",
    },
    "--now": {"type": instant, "help": "run time in ISO form, by default the clock's"},
    "--tenant": {"action": "append", "help": "only this tenant; may be repeated"},
    "--first": {"type": date.fromisoformat, "help": "first date to cover"},
    "--last": {
        "type": date.fromisoformat,
        "help": "last date to cover, by default today",
    },
    "--every": {"help": "such as '5 minutes'; by default stop when caught up"},
    "--batch-gib": {
        "type": int,
        "default": BATCH_BYTES >> 30,
        "help": "most of a log per batch",
    },
}


def _load_settings(options: Namespace) -> Settings:
    return (
        Settings.from_toml(options.settings) if options.settings else DEFAULT_SETTINGS
    )


def _get_run_time(options: Namespace) -> datetime:
    return options.now or datetime.now(UTC)


def _read_logs(spark: SparkSession, options: Namespace) -> ChangeLogs:
    return ChangeLogs.read(spark, options.data, _load_settings(options).source)


def _read_log_streams(spark: SparkSession, options: Namespace) -> ChangeLogs:
    source = _load_settings(options).source
    return ChangeLogs.stream(spark, options.data, source, options.batch_gib << 30)


def _load_tenant_settings(
    spark: SparkSession, options: Namespace, doing: str
) -> TenantSettings:
    """The configured tenants, after naming those that cannot run."""
    tables = (
        table.read(spark, options.data) for table in (TENANT_SETTINGS, RATE_RULES)
    )
    tenants = TenantSettings(
        *tables, defaults=_load_settings(options), listed_only=True
    )
    for org_id, problem in tenants.problems().toLocalIterator():
        print(f"not {doing}: {org_id} ({problem})")
    return tenants


def _print_outcome_summary(account: DataFrame) -> None:
    totals = account.groupBy("outcome").agg(
        count("*"),
        F.min("report_date"),
        F.max("report_date"),
        F.sum("total_scans_value_usd"),
    )
    for outcome, days, first, last, dollars in totals.orderBy("outcome").collect():
        value = "" if dollars is None else f", worth ${dollars:,}"
        print(f"{outcome}: {days} tenant-days from {first} to {last}{value}")


def _require_existing_path(spark: SparkSession, path: str, what: str) -> str:
    """A store that was never written reads as empty, which would hide a mistyped path."""
    if not Location(spark, path).exists():
        raise ValueError(f"there is no {what} at {path}")
    return path


def _prepare_run(
    spark: SparkSession, options: Namespace
) -> tuple[ChangeLogs, SummaryTable, datetime]:
    if getattr(options, "snapshots", False):
        logs = SnapshotStore(
            spark, _require_existing_path(spark, options.data, "snapshot store")
        ).logs()
    else:
        logs = _read_logs(spark, options)
    return logs, SummaryTable(spark, options.table), _get_run_time(options)


def _sync(spark: SparkSession, options: Namespace) -> None:
    """Restate the prior weekday, or: DATE | rolling [DAYS] | backfill START [END]."""
    logs, table, now = _prepare_run(spark, options)
    for tenant in options.tenant or ():
        if logs.for_tenants([tenant]).orders.isEmpty():
            raise ValueError(f"tenant {tenant!r} has no orders")
    own = logs.for_tenants(options.tenant)
    _print_outcome_summary(
        sync.run_command(own, table, now, options.args, _load_settings(options))
    )


def _scheduled(spark: SparkSession, options: Namespace) -> None:
    """Make the latest daily sync that is due, unless it has been made. Safe to poll."""
    logs, table, now = _prepare_run(spark, options)
    settings = _load_settings(options)
    sync.run_scheduled(logs, table, settings.last_due_day(now), settings)


def _configured(spark: SparkSession, options: Namespace) -> None:
    """Make a rolling sync in which each tenant has its own settings and rate card."""
    tenants = _load_tenant_settings(spark, options, "synced")
    _print_outcome_summary(
        sync.sync_rolling(*_prepare_run(spark, options), rules=tenants)
    )


def _changed(spark: SparkSession, options: Namespace) -> None:
    """Restate the days, from a first one up to today, that changes since the last run affect."""
    logs, table, now = _prepare_run(spark, options)
    settings = _load_settings(options)
    refresh_changed(logs, table, now, options.start, settings.date_of(now), settings)


def _import(spark: SparkSession, options: Namespace) -> None:
    """Load existing spreadsheets into the table. Unusable rows go to the output folder."""
    table = SummaryTable(spark, options.table)
    set_aside = import_sheets(
        SHEET_ROWS.read(spark, options.data), table, _load_settings(options)
    )
    set_aside.write.parquet(options.output)


def _export(spark: SparkSession, options: Namespace) -> None:
    """Write the table as one CSV file per tenant and month."""
    table = SummaryTable(
        spark, _require_existing_path(spark, options.table, "summary table")
    )
    export_csv(table.read(), options.output)


def _land(spark: SparkSession, options: Namespace) -> None:
    """Add a delivery of the four logs to a store that is split by tenant."""
    LandingStore(spark, options.output).land(_read_logs(spark, options))


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge a delivery of the four logs into current-state tables, from which syncs can run."""
    SnapshotStore(spark, options.output).merge(_read_logs(spark, options))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Copy the logs without the versions that were superseded before a cutoff."""
    logs = _read_logs(spark, options)
    compact_logs(spark, logs, options.output, options.cutoff)


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[options.name](spark, options.output, _load_settings(options))
    job.start(_read_log_streams(spark, options), options.every).awaitTermination()


def _onboard(spark: SparkSession, options: Namespace) -> None:
    """Start a dashboard with a backfill from a first date, then follow the streams. Resumable."""
    job = OnboardedDashboard(
        spark, options.output, options.start, settings=_load_settings(options)
    )
    job.load_history(_read_logs(spark, options), _get_run_time(options))
    job.start(_read_log_streams(spark, options), options.every).awaitTermination()


def _alerts(spark: SparkSession, options: Namespace) -> None:
    """Put the alerts that have come due since yesterday into an outbox, once. Safe to poll."""
    settings = _load_settings(options)
    now = _get_run_time(options)
    firings = get_due_triggers(
        options.first or settings.date_of(now) - timedelta(days=1), now, settings
    )
    tenants = _load_tenant_settings(spark, options, "alerted")
    AlertOutbox(spark, options.output).fire(
        _read_logs(spark, options), firings, tenants
    )


def _report(spark: SparkSession, options: Namespace) -> None:
    """Write one of the ready-to-run reports as Parquet."""
    settings = _load_settings(options)
    now = _get_run_time(options)
    first = options.first or (options.last or settings.date_of(now)) - REPORT_PERIOD
    run = Run(
        settings, now, first, options.last, options.tenant and tuple(options.tenant)
    )
    discover_reports()[options.name](spark, options.data, run).write.parquet(
        options.output
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "casetally", description="Daily cohort reporting from change logs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *options: str
    ) -> ArgumentParser:
        own = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        own.set_defaults(run=run)
        for option in options:
            own.add_argument(option, **_OPTIONS[option])
        return own

    of_a_sync = ("--data", "--table", "--settings", "--now")
    command(_sync, *of_a_sync, "--snapshots", "--tenant").add_argument(
        "args", nargs="*"
    )
    command(_scheduled, *of_a_sync)
    command(_configured, *of_a_sync, "--snapshots")
    command(_changed, *of_a_sync).add_argument("start", type=date.fromisoformat)
    command(_import, "--data", "--table", "--output", "--settings")
    command(_export, "--table", "--output")
    of_a_job = ("--data", "--output", "--settings")
    command(_land, *of_a_job)
    command(_merge, *of_a_job)
    command(_compact, *of_a_job).add_argument("cutoff", type=instant)
    of_a_stream = (*of_a_job, "--every", "--batch-gib")
    command(_stream, *of_a_stream).add_argument("name", choices=STREAMS)
    command(_onboard, *of_a_stream, "--now").add_argument(
        "start", type=date.fromisoformat
    )
    command(_alerts, *of_a_job, "--now", "--first")
    report = command(_report, *of_a_job, "--now", "--tenant", "--first", "--last")
    report.add_argument("name", choices=sorted(discover_reports()), metavar="name")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    try:
        options.run(build_session(), options)
    except ValueError as error:
        parser.error(str(error))
