"""Seed the summary table from tenants' existing spreadsheets."""

from pyspark.sql import DataFrame

from casetally.plans.sheets import parse_summary_rows, get_rejected_rows
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.summary_table import SummaryTable


def import_sheets(
    sheet_df: DataFrame, table: SummaryTable, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert daily rows from the spreadsheets and return rejected rows with their ``reason``."""
    table.upsert(parse_summary_rows(sheet_df, settings))
    return get_rejected_rows(sheet_df, settings)
