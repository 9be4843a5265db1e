"""Spreadsheet import, export and reconciliation for the dashboard."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from casetally.functions.dates import is_weekend
from casetally.jobs.sheet_import import import_sheets
from casetally.plans import sheets
from casetally.plans.cases import DAY_KEY, get_cohort_orders
from casetally.queries._shared import (
    write_rejected_rows,
    create_summary_table,
    compute_backfill_rows,
)
from casetally.run import Run
from casetally.sources.csv_export import export_csv, read_csv_export
from casetally.sources.scratch import scratch_path
from casetally.sources.tables import SHEET_ROWS


def summary_import(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Import the spreadsheets into a summary table and write out rejected rows with a reason."""
    table = create_summary_table(spark)
    rejected_rows = import_sheets(
        run.table(SHEET_ROWS, spark, data_dir), table, run.settings
    )
    write_rejected_rows(table.location, "rows_not_imported", rejected_rows)
    return table.read()


def sheet_row_placement(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the spreadsheet row that a backfill would overwrite or append for each day."""
    days = (
        get_cohort_orders(run.logs(spark, data_dir), run.settings)
        .select(DAY_KEY)
        .distinct()
    )
    is_published = col("report_date").between(*run.span) & ~is_weekend("report_date")
    sheet_rows = run.table(SHEET_ROWS, spark, data_dir)
    return sheets.assign_row_positions(
        days.where(is_published), sheet_rows, run.settings
    )


def dashboard_export(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Export the period as one CSV file per tenant and month, and read every record back."""
    path = scratch_path(spark, "export")
    export_csv(compute_backfill_rows(spark, data_dir, run), path)
    return read_csv_export(spark, path)


def sheet_reconciliation(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Classify each day as missing, extra, stale or current for tenants with a spreadsheet."""
    sheet_rows = run.table(SHEET_ROWS, spark, data_dir)
    stored = sheets.parse_summary_rows(sheet_rows, run.settings)
    tenants = sheet_rows.select("org_id").distinct()
    recomputed = compute_backfill_rows(spark, data_dir, run).join(tenants, "org_id")
    return sheets.reconcile_summaries(
        stored.where(col("report_date").between(*run.span)), recomputed
    )
