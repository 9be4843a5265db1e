"""Helpers shared by the report modules."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from casetally.jobs.snapshots import SnapshotStore
from casetally.plans import sheets
from casetally.plans.figures import build_weekday_rows
from casetally.run import Run
from casetally.sources.files import Location
from casetally.sources.scratch import scratch_path
from casetally.sources.summary_table import SummaryTable
from casetally.sources.tables import RATE_RULES, SHEET_ROWS, TENANT_SETTINGS
from casetally.tenant_settings import TenantSettings

LOAD_BOUNDARIES = (datetime(2026, 5, 13, tzinfo=UTC), datetime(2026, 6, 22, tzinfo=UTC))

_log = logging.getLogger(__name__)


def create_summary_table(spark: SparkSession) -> SummaryTable:
    """Create an empty summary table in scratch space."""
    return SummaryTable(spark, scratch_path(spark, "summary"))


def import_summary_table(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> SummaryTable:
    """Create a summary table populated from the tenants' existing spreadsheets."""
    table = create_summary_table(spark)
    table.upsert(
        sheets.parse_summary_rows(run.table(SHEET_ROWS, spark, data_dir), run.settings)
    )
    return table


def build_snapshot_store(
    spark: SparkSession, data_dir: str, run: Run, boundaries: Sequence[datetime]
) -> SnapshotStore:
    """Build current-state tables in scratch space by merging the logs one batch at a time."""
    store = SnapshotStore(spark, scratch_path(spark, "snapshots"))
    for batch in run.logs(spark, data_dir).split_by_arrival(boundaries):
        store.merge(batch)
    return store


def load_tenant_settings(
    spark: SparkSession, data_dir: str, run: Run
) -> TenantSettings:
    """Load settings and rate cards for only the tenants listed in the settings table."""
    tables = (
        run.table(table, spark, data_dir) for table in (TENANT_SETTINGS, RATE_RULES)
    )
    return TenantSettings(*tables, defaults=run.settings, listed_only=True)


def write_rejected_rows(
    output_dir: Location, name: str, rejected_rows: DataFrame
) -> None:
    """Write a run's rejected rows under its output directory and log the path."""
    path = (output_dir / "_reports" / name).path
    rejected_rows.write.parquet(path)
    _log.info("%s written to %s", name, path)


def compute_backfill_rows(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute the backfill rows for the run's period without writing them."""
    return build_weekday_rows(
        run.logs(spark, data_dir), *run.span, lit(run.now), run.settings
    )
