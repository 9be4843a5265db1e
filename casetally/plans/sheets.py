"""Import and reconcile hand-edited tenant spreadsheets that predate or mirror the summary table."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    get,
    isnull,
    lit,
    struct,
    when,
)

from casetally.functions.cells import (
    parse_instant,
    parse_integer,
    parse_number,
    parse_sheet_date,
)
from casetally.functions.dates import month_label
from casetally.functions.text import or_empty, trim_whitespace
from casetally.operators.versions import first_per_key
from casetally.plans.cases import DAY_KEY
from casetally.plans.figures import COUNT_COLUMNS, USD_COLUMNS
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.summary_table import DISPLAY_HEADERS, SUMMARY_COLUMNS

HEADER_ROW = 1
TAB_KEY = ["org_id", "tab_name"]

# Cell parsers by column type. Unparseable numbers default to 0.
_PARSERS = {
    "date": parse_sheet_date,
    "bigint": lambda cell: coalesce(parse_integer(trim_whitespace(cell)), lit(0)),
    "double": lambda cell: coalesce(parse_number(trim_whitespace(cell)), lit(0)),
    "string": or_empty,
    "timestamp": parse_instant,
}


def _classify_sheet_rows(sheet_rows: DataFrame, settings: Settings) -> DataFrame:
    """Add ``report_date`` and a rejection ``reason``, null for dated rows in the expected tab."""
    expected_tab = month_label("report_date", settings.column("tab_suffix"))
    return sheet_rows.withColumn(
        "report_date", parse_sheet_date(get("cells", 0))
    ).withColumn(
        "reason",
        when(col("row_no") <= HEADER_ROW, "header")
        .when(isnull("report_date"), "no_date")
        .when(col("tab_name") != expected_tab, "wrong_tab"),
    )


def get_first_row_per_day(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Deduplicate sheet rows by tenant and date, keeping the first row in the expected tab."""
    valid_rows = _classify_sheet_rows(sheet_rows, settings).where("reason IS NULL")
    return first_per_key(valid_rows, DAY_KEY, ["row_no"])


def parse_summary_rows(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Parse the spreadsheets' daily rows into the summary table schema."""
    parsed_columns = {
        name: _PARSERS[SUMMARY_COLUMNS[name]](get("cells", index))
        for index, name in enumerate(DISPLAY_HEADERS)
    }
    parsed_rows = get_first_row_per_day(sheet_rows, settings).withColumns(
        parsed_columns
    )
    return parsed_rows.withColumnRenamed("tab_name", "month_label").select(
        *SUMMARY_COLUMNS
    )


def get_rejected_rows(
    sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the raw sheet rows that ``parse_summary_rows`` rejects, with the ``reason``."""
    return (
        _classify_sheet_rows(sheet_rows, settings)
        .join(
            get_first_row_per_day(sheet_rows, settings),
            [*TAB_KEY, "row_no"],
            "left_anti",
        )
        .select(
            *sheet_rows.columns,
            coalesce("reason", lit("repeated_date")).alias("reason"),
        )
    )


def assign_row_positions(
    days: DataFrame, sheet_rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Assign each of the distinct ``days`` a tab and row number in its tenant's spreadsheet.

    Days that already have a row are updated in place. New days are appended to their tab in date
    order, starting below the header row if the tab does not exist yet.
    """
    existing_rows = get_first_row_per_day(sheet_rows, settings).select(
        *DAY_KEY, "row_no"
    )
    tabs = sheet_rows.groupBy(TAB_KEY).agg(F.max("row_no").alias("last_row"))
    is_new = isnull("row_no")
    append_offset = count_if(is_new).over(
        Window.partitionBy(TAB_KEY).orderBy("report_date")
    )
    append_row_no = coalesce("last_row", lit(HEADER_ROW)) + append_offset
    return (
        days.withColumn(
            "tab_name", month_label("report_date", settings.column("tab_suffix"))
        )
        .join(existing_rows, DAY_KEY, "left")
        .join(tabs, TAB_KEY, "left")
        .select(
            *DAY_KEY,
            "tab_name",
            when(is_new, "append").otherwise("update").alias("action"),
            coalesce("row_no", append_row_no).alias("row_no"),
            isnull("last_row").alias("new_tab"),
        )
    )


def reconcile_summaries(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Compare the count and USD metrics of stored and recomputed summaries by tenant and day."""
    metrics = (*COUNT_COLUMNS, *USD_COLUMNS)

    def pack_metrics(df: DataFrame, name: str) -> DataFrame:
        return df.select(*DAY_KEY, struct(*metrics).alias(name))

    def flag_mismatch(metric: str) -> Column:
        return (col(f"stored.{metric}") != col(f"fresh.{metric}")).cast("int")

    state = (
        when(isnull("stored"), "missing")
        .when(isnull("fresh"), "leftover")
        .when(col("differing_figures") > 0, "outdated")
        .otherwise("current")
    )
    return (
        pack_metrics(stored, "stored")
        .join(pack_metrics(recomputed, "fresh"), DAY_KEY, "full")
        .withColumn("differing_figures", sum(map(flag_mismatch, metrics)))
        .withColumn("state", state)
        .selectExpr(
            *DAY_KEY,
            "state",
            "differing_figures",
            "stored.cases_added AS stored_cases",
            "fresh.cases_added AS fresh_cases",
            "stored.total_scans_value_usd AS stored_value_usd",
            "fresh.total_scans_value_usd AS fresh_value_usd",
        )
    )
