"""Parse and format manually entered spreadsheet cells and arguments.

Spark's casts are lenient (``2026-7`` is a date, ``1e3`` a number), so each parser validates the
format before casting. Invalid input returns null instead of raising an error.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    lit,
    regexp_replace,
    struct,
    timestamp_add,
    to_csv,
    unix_micros,
    when,
)

from casetally.functions import ColumnOrName
from casetally.functions.text import trim_whitespace

# Epoch for spreadsheet serial dates. Only numbers strictly inside the range (1982 to 2064) are
# parsed as dates, so a count entered in the date column by mistake is rejected.
SERIAL_EPOCH = date(1899, 12, 30)
SERIAL_RANGE = (30_000, 60_000)

_YEAR = r"(?!0000)\d{4}"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_US_DATE = rf"(\d\d?)/(\d\d?)/({_YEAR})"


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)


def parse_integer(text: Column, max_digits: int = 18) -> Column:
    """Parse an unsigned integer of at most ``max_digits`` digits."""
    return _null_unless_matches(text, rf"\d{{1,{max_digits}}}").try_cast("long")


def parse_number(text: Column) -> Column:
    """Parse an unsigned number with an optional fractional part as a double."""
    return _null_unless_matches(text, r"\d+(\.\d+)?").try_cast("double")


def parse_iso_date(text: Column) -> Column:
    """Parse a valid date in strict ``YYYY-MM-DD`` format."""
    return _null_unless_matches(text, _ISO_DATE).try_cast("date")


def parse_sheet_date(cell: Column) -> Column:
    """Parse a spreadsheet date in ISO, ``M/D/YYYY`` or serial number format."""
    text = trim_whitespace(cell)
    us_date = regexp_replace(
        _null_unless_matches(text, _US_DATE), _US_DATE, "$3-$1-$2"
    ).try_cast("date")
    number = parse_number(text)
    low, high = SERIAL_RANGE
    serial = when((number > low) & (number < high), number).cast("int")
    return coalesce(parse_iso_date(text), us_date, date_add(lit(SERIAL_EPOCH), serial))


def parse_instant(text: Column) -> Column:
    """Parse a valid timestamp in strict ``YYYY-MM-DDTHH:MM:SS.sssZ`` format."""
    return _null_unless_matches(text, rf"{_ISO_DATE}T\d\d:\d\d:\d\d\.\d\d\dZ").try_cast(
        "timestamp"
    )


def format_instant(instant: ColumnOrName) -> Column:
    """Format a timestamp for ``parse_instant``, in UTC regardless of the session time zone."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_ntz = timestamp_add("MICROSECOND", unix_micros(instant), epoch)
    return to_csv(
        struct(utc_ntz), {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"}
    )
