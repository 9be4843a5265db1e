"""Test helpers for building small input datasets and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from casetally.queries import load_report_sql
from casetally.sources import tables

type Row = dict[str, object]
type Data = Mapping[str, list[Row]]

TABLES = {
    table.name: table
    for table in (
        *tables.LOGS,
        tables.TENANT_SETTINGS,
        tables.RATE_RULES,
        tables.SHEET_ROWS,
        tables.SYNC_REQUESTS,
    )
}
LOG_NAMES = [log.name for log in tables.LOGS]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
_sequence_counter = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_epoch_millis(dt: datetime) -> int:
    return round(dt.timestamp() * 1000)


def make_change(at: str = "2026-07-01 06:00", **overrides: object) -> Row:
    """Build a change log row for tenant A with equal event and ingestion times. Later calls win ties."""
    sequence_number = next(_sequence_counter)
    defaults = {
        "org_id": "A",
        "source_timestamp": to_epoch_millis(parse_utc(at)),
        "change_sequence_number": sequence_number,
        "uuid": f"change-{sequence_number}",
        "change_type": "UPDATE",
        "ingested_at": parse_utc(at),
    }
    return defaults | overrides


def order(order_id: str, created: str = "2026-07-01 05:00", **overrides: object) -> Row:
    """Build an order log row, defaulting to an assigned MRI with a patient ID unique to the order."""
    defaults = {
        "patient_id": f"p-{order_id}",
        "regimen_name": "MRI",
        "assigned_to_name": "Agent 1",
    }
    return make_change(
        order_id=order_id, created_at=parse_utc(created), **(defaults | overrides)
    )


def status(order_id: str, auth_status: str | None, **overrides: object) -> Row:
    return make_change(order_id=order_id, master_auth_status=auth_status, **overrides)


def make_comment(
    comment_id: str, order_id: str | None, comment_type: str | None, **overrides: object
) -> Row:
    return make_change(
        id=comment_id, order_id=order_id, comment_type=comment_type, **overrides
    )


def chart(
    chart_id: str, order_id: str | None, mrn: str | None, **overrides: object
) -> Row:
    return make_change(id=chart_id, order_id=order_id, patient_id=mrn, **overrides)


def make_arrow_table(columns: Mapping[str, str], rows: Iterable[Row]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``a int, b string``."""
    columns = dict(column.split() for column in schema.split(", "))
    records = (dict(zip(columns, row, strict=True)) for row in rows)
    return spark.createDataFrame(make_arrow_table(columns, records))


def append_input_files(folder: Path, **rows_by_table: list[Row]) -> str:
    """Append one Parquet file to every table in a data folder. Omitted tables get an empty file."""
    file_number = next(_sequence_counter)
    for name, table in TABLES.items():
        table_dir = Path(table.path(str(folder)))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table.columns, rows_by_table.get(name, [])),
            table_dir / f"{file_number}.parquet",
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query over the tables of a data folder."""
    with duckdb.connect(config={"threads": 2}) as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name, table in TABLES.items():
            path = Path(table.path(folder))
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(query).to_arrow_table()


def expected(folder: str, report: str) -> pa.Table:
    """Run the report's reference SQL on a data folder and return the expected result."""
    return run_sql(folder, load_report_sql(report))


def to_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples sorted nulls first, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = [
        tuple(row.values())
        for row in table.select(columns or table.column_names).to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_same_rows(
    actual_table: DataFrame | pa.Table, expected_table: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Doubles use a tolerance."""
    actual_table, expected_table = (
        t.toArrow() if isinstance(t, DataFrame) else t
        for t in (actual_table, expected_table)
    )
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    fields_floats_last = sorted(
        actual_table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = [field.name for field in fields_floats_last]
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual_table, *columns),
        to_sorted_tuples(expected_table, *columns),
        strict=False,
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"
    assert len(actual_table) == len(expected_table)


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-10, abs_tol=1e-12)
    return got == want
