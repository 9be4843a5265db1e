"""Compare every report that has an exact SQL equivalent against its reference query."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files
from pathlib import Path

import pytest

from casetally import queries
from casetally.operators.skew import HOT_KEY_ROWS_CONF
from casetally.session import default_conf
from tests.messy import generate_messy_data, with_hot_keys
from tests.support import assert_same_rows, append_input_files, expected

REPORTS = {
    name: report
    for name, report in queries.discover_reports().items()
    if (files(queries) / "sql" / f"{name}.sql").is_file()
}
MAIN_REPORTS = [
    name for name, report in REPORTS.items() if not report.__module__.endswith("steps")
]

# Reports that switch to a skew-handling code path when they detect a hot key.
SPLITTING_REPORTS = [
    "assignee_at_decision",
    "backfill",
    "case_rows",
    "demographics_fanout",
    "feed_lag_report",
    "next_morning_summary",
    "non_allotted_worklist",
    "order_field_changes",
    "orphan_records",
    "resubmissions_after_denial",
    "same_day_duplicates",
    "scheduled_alerts",
    "status_history",
    "stream_undocumented_denials",
    "turnaround_tab",
    "unique_case_flag",
]


def compare_all(
    spark, request, data_dir: str, names: Iterable[str]
) -> dict[str, Future]:
    """Compare the selected reports to their SQL concurrently; one small report leaves cores idle."""
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    }

    def compare_report(name: str) -> int:
        expected_rows = expected(data_dir, name)
        assert_same_rows(REPORTS[name](spark, data_dir), expected_rows)
        return len(expected_rows)

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(compare_report, name)
            for name in names
            if name in selected_names
        }


@pytest.fixture(scope="module")
def on_sample(spark, request, data_root):
    return compare_all(spark, request, str(data_root / "sf0.001"), MAIN_REPORTS)


@pytest.fixture(scope="module")
def on_messy(spark, request, messy):
    return compare_all(spark, request, messy, REPORTS)


@pytest.fixture(scope="module")
def on_skewed(spark, request, tmp_path_factory):
    data_dir = append_input_files(
        tmp_path_factory.mktemp("skewed"), **with_hot_keys(generate_messy_data(seed=2))
    )
    with default_conf(spark, {HOT_KEY_ROWS_CONF: "20"}):
        return compare_all(spark, request, data_dir, SPLITTING_REPORTS)


@pytest.mark.parametrize("name", MAIN_REPORTS)
def test_matches_sql_on_sample_data(on_sample, name):
    assert on_sample[name].result() > 0


@pytest.mark.parametrize("name", REPORTS)
def test_matches_sql_on_messy_data(on_messy, name):
    assert on_messy[name].result() > 0


@pytest.mark.parametrize("name", SPLITTING_REPORTS)
def test_matches_sql_when_hot_keys_are_split(on_skewed, name):
    assert on_skewed[name].result() > 0


def test_every_report_is_documented():
    docs_text = (Path(__file__).parents[1] / "docs" / "reports.md").read_text()
    assert [
        name for name in queries.discover_reports() if f"| `{name}` |" not in docs_text
    ] == []
