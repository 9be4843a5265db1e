import re
from datetime import date, time, timedelta
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from casetally.functions import cells, dates, quoted, text
from casetally.functions.numbers import percentage
from casetally.functions.patterns import to_java_regex
from tests.support import make_df, parse_utc

JULY_1 = date(2026, 7, 1)


@pytest.fixture(scope="module")
def check(spark):
    """Return a helper that tests a column function against an ``{input: expected}`` dict."""

    def assert_outputs(column_fn, types: str, cases: dict) -> None:
        schema = ", ".join(f"c{i} {dtype}" for i, dtype in enumerate(types.split()))
        df = make_df(
            spark, schema, [key if isinstance(key, tuple) else (key,) for key in cases]
        )
        results = df.select(column_fn(*map(col, df.columns))).toArrow()[0].to_pylist()
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_outputs


def test_label_lowercases_and_trims_only_surrounding_whitespace(check):
    cases = {
        "\t Denied\r\n": "denied",
        "\xa0REFUSÉ\u3000": "refusé",
        "a  b": "a  b",
        None: "",
    }
    check(text.label, "string", cases | {"\u200bx": "\u200bx"})


def test_case_key_is_null_only_when_mrn_is_null(check):
    cases = {(" CT", "m|1", JULY_1): " CT|m|1|2026-07-01", (None, "", None): "||"}
    check(text.case_key, "string string date", cases | {("CT", None, JULY_1): None})


def test_percentages_are_rounded_from_doubles(check):
    check(
        percentage,
        "bigint bigint",
        {(1, 16): 6.3, (2, 3): 66.7, (23, 80): 28.7, (0, 0): None},
    )


def test_local_date_uses_given_time_zone(check):
    cases = {
        (parse_utc("2026-06-30 18:29:59.999999"), "Asia/Kolkata"): date(2026, 6, 30),
        (parse_utc("2026-06-30 18:30"), "Asia/Kolkata"): JULY_1,
        (parse_utc("2026-03-08 04:30"), "America/New_York"): date(2026, 3, 7),
        (parse_utc("2026-03-09 04:30"), "America/New_York"): date(2026, 3, 9),
        (parse_utc("1969-12-31 23:59:59.5"), "UTC"): date(1969, 12, 31),
        (None, "UTC"): None,
    }
    check(dates.local_date, "timestamp string", cases)


def test_next_run_date_cutoff_is_inclusive(check):
    cases = {
        parse_utc("2026-07-01 05:30"): JULY_1,
        parse_utc("2026-07-01 05:30:00.000001"): date(2026, 7, 2),
    }
    check(
        lambda timestamp: dates.next_run_date(timestamp, time(11), "Asia/Kolkata"),
        "timestamp",
        cases,
    )


def test_is_iana_zone_accepts_only_iana_names(check):
    valid = ["Asia/Kolkata", "UTC", "Etc/GMT+5", "EST", "Zulu"]
    invalid = [
        "America/Chicgo",
        "asia/kolkata",
        "+05:30",
        "UTC+5",
        "IST",
        "Z",
        "",
        " UTC",
    ]
    check(
        dates.is_iana_zone, "string", {zone: zone in valid for zone in valid + invalid}
    )


def test_weekday_arithmetic_matches_brute_force(check):
    days = [date(1969, 12, 20) + timedelta(days=n) for n in range(24)]
    weekdays = [day for day in days if day.weekday() < 5]
    prior_weekdays = {day: max(d for d in weekdays if d < day) for day in days[4:]}
    check(dates.prior_weekday, "date", prior_weekdays)

    pairs = list(product(days, days))
    counts = {(a, b): sum(a < day <= b for day in weekdays) for a, b in pairs if a <= b}
    check(dates.workdays_between, "date date", counts)
    ranges = {
        (a, b): [d for d in weekdays if a <= d <= b] if a <= b else None
        for a, b in pairs
    }
    check(dates.weekdays_between, "date date", ranges)


def test_date_range_across_dst_transition_has_each_date_once(check):
    week = [date(2026, 3, 5) + timedelta(days=n) for n in range(7)]
    check(dates.dates_between, "date date", {(week[0], week[-1]): week})


def test_parse_sheet_date_accepts_iso_us_and_serial_formats(check):
    valid = [
        "2026-07-01",
        "\xa02026-07-01\n",
        "7/1/2026",
        "07/01/2026",
        "46204",
        "46204.9",
    ]
    invalid = [
        "30000",
        "60000",
        "2026-7-1",
        "7/1/26",
        "2026-02-30",
        "13/45/2026",
        "4e4",
        "",
        None,
    ]
    cases = dict.fromkeys(valid, JULY_1) | dict.fromkeys(
        [*invalid, "0000-01-01", "9" * 400]
    )
    check(cells.parse_sheet_date, "string", cases | {"30000.5": date(1982, 2, 18)})


def test_timestamps_round_trip_through_strings(check):
    # The second wall-clock time falls in a DST gap in the session time zone.
    iso_strings = ["2026-07-06T05:30:00.120Z", "2026-03-08T02:30:00.000Z"]
    cases = {value: parse_utc(value[:-1]) for value in iso_strings}
    invalid = [
        "2026-07-06T24:00:00.000Z",
        "2026-07-06T05:30:60.000Z",
        f" {iso_strings[0]}",
        f"{iso_strings[0]}\n",
    ]
    check(cells.parse_instant, "string", cases | dict.fromkeys(invalid))
    check(
        cells.format_instant,
        "timestamp",
        {instant: value for value, instant in cases.items()},
    )


def test_to_java_regex_uses_ascii_word_boundaries(spark):
    patterns = [
        r"\bct\b",
        r"\Bct",
        r"\bx?-",
        r"\\b",
        r"\\\bb",
        r"[\b]",
        r"[\]a]\b",
        r"a\b|\b\d{2}",
    ]
    names = [
        "ct",
        "éct",
        "ect",
        "ct_",
        "胸部CT",
        "a-",
        "-",
        "\\b",
        "\b",
        "]b",
        "aé",
        "é12",
        "K",
    ]
    df = make_df(spark, "pattern string, name string", product(patterns, names))
    actual_matches = df.where(
        f"name RLIKE {to_java_regex('pattern', quoted('i'))}"
    ).collect()
    expected_matches = [
        pair for pair in product(patterns, names) if re.search(*pair, re.ASCII | re.I)
    ]
    assert sorted(map(tuple, actual_matches)) == sorted(expected_matches)


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text(), max_size=20))
def test_quoted_strings_round_trip_through_sql(spark, texts):
    texts = [*texts, "it's \\ ${spark.app.name} %_\\%"]
    assert list(spark.sql(f"SELECT {', '.join(map(quoted, texts))}").first()) == texts
