"""CSV export of the dashboard for spreadsheet import, with one file per tenant and monthly tab."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    format_string,
    isnotnull,
    monotonically_increasing_id,
    row_number,
    url_decode,
    url_encode,
    when,
)

from casetally.functions.cells import format_instant
from casetally.functions.text import or_empty
from casetally.session import get_shuffle_partitions
from casetally.sources.summary_table import DISPLAY_HEADERS, SUMMARY_COLUMNS
from casetally.sources.tables import to_ddl

PARTITION_COLUMNS = ("org_id", "month_label")

# Use RFC 4180 quoting and disable trimming: an MRN may contain spaces, quotes and line breaks.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_cell(column_name: str) -> Column:
    match SUMMARY_COLUMNS[column_name]:
        case "timestamp":
            return when(isnotnull(column_name), format_instant(column_name))
        case "double":
            return format_string("%.1f", column_name)
        case _:
            return col(column_name).cast("string")


def export_csv(summary_df: DataFrame, path: str) -> None:
    """Write summary rows in date order with display headers, overwriting the affected partitions.

    Files are written to ``org_id=<tenant>/month_label=<tab>/*.csv``, with both partition values
    URL-encoded. A file holds at most 31 days, so writing each from one task is not a bottleneck.
    """
    cells = [
        _format_cell(name).alias(header) for name, header in DISPLAY_HEADERS.items()
    ]
    (
        summary_df.withColumns({name: url_encode(name) for name in PARTITION_COLUMNS})
        .repartition(
            get_shuffle_partitions(summary_df.sparkSession), *PARTITION_COLUMNS
        )
        .sortWithinPartitions(*PARTITION_COLUMNS, "report_date")
        .select(*PARTITION_COLUMNS, *cells)
        .write.partitionBy(*PARTITION_COLUMNS)
        .options(
            **_CSV_OPTIONS, header=True, quoteAll=True, partitionOverwriteMode="dynamic"
        )
        .csv(path, mode="overwrite")
    )


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all exported records as strings, with a per-file ``row_no``. The header is row 1."""
    schema = to_ddl(dict.fromkeys([*DISPLAY_HEADERS, *PARTITION_COLUMNS], "string"))
    file_window = Window.partitionBy(*PARTITION_COLUMNS).orderBy("position")
    # In multiLine mode each file is read by a single task, so the IDs increase in record order.
    return (
        spark.read.options(**_CSV_OPTIONS, multiLine=True)
        .csv(path, schema=schema)
        .withColumn("position", monotonically_increasing_id())
        .select(
            *(url_decode(or_empty(name)).alias(name) for name in PARTITION_COLUMNS),
            row_number().over(file_window).cast("long").alias("row_no"),
            *(or_empty(name).alias(name) for name in DISPLAY_HEADERS),
        )
    )
