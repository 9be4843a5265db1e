"""Input table definitions and helpers for reading and writing Parquet tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from casetally.sources.files import Location

type Columns = dict[str, str]
# A row filter applied to a table, such as a semi-join.
type Narrowing = Callable[[DataFrame], DataFrame]

# Log rows are mostly random hexadecimal IDs, which Snappy compresses poorly.
LOG_COMPRESSION = "zstd"


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""


def to_ddl(columns: Columns) -> str:
    """Format column names and types as a DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class Table:
    """An input table, stored in a data folder as the file or folder ``<name>.<format>``."""

    name: str
    columns: Columns

    @property
    def key(self) -> str:
        """The first column's name. In a change log, this is the record key within a tenant."""
        return next(iter(self.columns))

    def path(self, folder: str, file_format: str = "parquet") -> str:
        return f"{folder}/{self.name}.{file_format}"

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Read the table from a data folder and conform it to the declared schema."""
        return self.conform(self.as_stored(spark, self.path(folder)))

    def as_stored(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> DataFrame:
        """Read a path with its inferred schema, or the declared schema if it has no files.

        Forcing the declared schema would read a missing column as nulls, so a log without
        ``change_type`` would silently restore every deleted record.
        """
        reader = spark.read.format(file_format).option("recursiveFileLookup", True)
        try:
            return reader.load(path)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return reader.schema(to_ddl(self.columns)).load(path)

    def conform(self, rows: DataFrame, is_typed: bool = True) -> DataFrame:
        """Select the declared columns, raising ``SchemaError`` for any missing or mistyped ones.

        Columns are also resolved inside structs, because some feeds nest their metadata.
        Timestamps without a time zone are treated as UTC. If ``is_typed`` is false, columns are
        cast to their declared types.
        """
        available = {
            child.name: (
                col(f"`{field.name}`")[child.name],
                child.dataType.simpleString(),
            )
            for field in rows.schema
            for child in getattr(field.dataType, "fields", ())
        }
        available.update(
            {name: (col(f"`{name}`"), dtype) for name, dtype in rows.dtypes}
        )
        for name, (column, dtype) in available.items():
            if dtype == "timestamp_ntz":
                utc_string = concat(column.cast("string"), lit("Z"))
                available[name] = (utc_string.cast("timestamp"), "timestamp")
            elif not is_typed and name in self.columns:
                available[name] = (column.cast(self.columns[name]), self.columns[name])
        errors = [
            (
                f"{name} is {available[name][1]}, not {dtype}"
                if name in available
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if name not in available or available[name][1] != dtype
        ]
        if errors:
            raise SchemaError(f"{self.name}: {'; '.join(errors)}")
        return rows.select(*(available[name][0].alias(name) for name in self.columns))


# Metadata columns that the change feed adds to every row. source_timestamp is in epoch milliseconds.
FEED_COLUMNS = {
    "source_timestamp": "bigint",
    "change_sequence_number": "bigint",
    "uuid": "string",
    "change_type": "string",
    "ingested_at": "timestamp",
}


def _define_log_table(name: str, key: str, **payload: str) -> Table:
    return Table(name, {key: "string", "org_id": "string", **payload, **FEED_COLUMNS})


ORDER_LOG = _define_log_table(
    "order_log",
    "order_id",
    created_at="timestamp",
    patient_id="string",
    regimen_name="string",
    date_of_service="date",
    assigned_to_name="string",
)
STATUS_LOG = _define_log_table("status_log", "order_id", master_auth_status="string")
DEMOGRAPHICS_LOG = _define_log_table(
    "demographics_log", "id", order_id="string", patient_id="string"
)
COMMENT_LOG = _define_log_table(
    "comment_log", "id", order_id="string", comment_type="string", comment_text="string"
)
LOGS = (ORDER_LOG, STATUS_LOG, DEMOGRAPHICS_LOG, COMMENT_LOG)


@dataclass(frozen=True)
class SourceTables:
    """Source table names and storage format for the four change logs.

    ``format`` is a Spark file format, or ``catalog`` for tables in a database.
    """

    order_log: str = ORDER_LOG.name
    status_log: str = STATUS_LOG.name
    demographics_log: str = DEMOGRAPHICS_LOG.name
    comment_log: str = COMMENT_LOG.name
    format: str = "parquet"

    def path(self, log: Table, folder: str) -> str:
        """Return a log's path, or its qualified table name if ``folder`` is a database."""
        name = getattr(self, log.name)
        return (
            f"{folder}.{name}"
            if self.format == "catalog"
            else f"{folder}/{name}.{self.format}"
        )

    def read(self, log: Table, spark: SparkSession, folder: str) -> DataFrame:
        path = self.path(log, folder)
        if self.format == "catalog":
            return log.conform(spark.table(path))
        return log.conform(
            log.as_stored(spark, path, self.format), self.format != "json"
        )

    def size(self, log: Table, spark: SparkSession, folder: str) -> int:
        """Return a log's size in bytes, or 0 for a catalog table or a missing path."""
        location = Location(spark, self.path(log, folder))
        return location.size() if self.format != "catalog" and location.exists() else 0

    def stream(
        self, log: Table, spark: SparkSession, folder: str, **options: object
    ) -> DataFrame:
        path = self.path(log, folder)
        reader = spark.readStream.options(**options)
        if self.format == "catalog":
            return log.conform(reader.table(path))
        schema = log.as_stored(spark, path, self.format).schema
        if Location(spark, path).is_file():
            # The file source requires a directory or a glob, so match the single file with a glob.
            path = f"{path.removesuffix(self.format)}{{{self.format}}}"
        stream_df = reader.load(path, self.format, schema, recursiveFileLookup=True)
        return log.conform(stream_df, self.format != "json")


TENANT_SETTINGS = Table(
    "tenant_settings",
    {
        "org_id": "string",
        "display_name": "string",
        "time_zone": "string",
        "tab_suffix": "string",
        "skip_weekends": "boolean",
        "require_cases": "boolean",
        "lookback_days": "int",
        "rolling_days": "int",
        "authorized_statuses": "array<string>",
        "nar_statuses": "array<string>",
        "pending_statuses": "array<string>",
        "denied_statuses": "array<string>",
        "denial_comment_types": "array<string>",
        "unassigned_labels": "array<string>",
    },
)
RATE_RULES = Table(
    "rate_rules",
    {
        "org_id": "string",
        "rule_no": "int",
        "pattern": "string",
        "flags": "string",
        "value_usd": "bigint",
    },
)
SHEET_ROWS = Table(
    "sheet_rows",
    {
        "org_id": "string",
        "tab_name": "string",
        "row_no": "int",
        "cells": "array<string>",
    },
)
SYNC_REQUESTS = Table(
    "sync_requests",
    {
        "request_id": "bigint",
        "org_id": "string",
        "requested_at": "timestamp",
        "args": "array<string>",
    },
)


def create_empty_df(spark: SparkSession, columns: Columns) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def read_table_or_empty(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read a job's Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not Location(spark, path).exists():
        return create_empty_df(spark, columns)
    return spark.read.schema(to_ddl(columns)).parquet(path).select(*columns)


def replace_partitions(rows: DataFrame, path: str, *partition_by: str) -> None:
    """Create or overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing writes a small partition as one file and splits a large one across many tasks.
    """
    (
        rows.hint("rebalance", *partition_by)
        .write.option("partitionOverwriteMode", "dynamic")
        .parquet(path, mode="overwrite", partitionBy=list(partition_by))
    )


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def overwrite_month_partitions(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the ``month`` partitions present in ``rows`` and return the full table."""
    replace_partitions(rows, path, "month")
    return read_table_or_empty(rows.sparkSession, path, dict(rows.dtypes))
