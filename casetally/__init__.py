"""Daily cohort reporting on prior-authorization orders, from change logs, on Apache Spark."""

from casetally.jobs.incremental import refresh_changed
from casetally.jobs.sync import (
    backfill,
    run_command,
    run_requests,
    run_scheduled,
    sync_date,
    sync_rolling,
)
from casetally.run import Run
from casetally.session import build_session
from casetally.settings import RateRule, Settings
from casetally.sources.logs import ChangeLogs
from casetally.sources.summary_table import SummaryTable
from casetally.sources.tables import SourceTables
from casetally.tenant_settings import TenantSettings

__all__ = [
    "ChangeLogs",
    "RateRule",
    "Run",
    "Settings",
    "SourceTables",
    "SummaryTable",
    "TenantSettings",
    "backfill",
    "build_session",
    "refresh_changed",
    "run_command",
    "run_requests",
    "run_scheduled",
    "sync_date",
    "sync_rolling",
]
