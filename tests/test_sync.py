from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from casetally import ChangeLogs, Settings, refresh_changed
from casetally.jobs import sync
from casetally.jobs.progress import Progress
from casetally.jobs.snapshots import SnapshotStore
from casetally.plans.impact import find_affected_days
from casetally.sources import summary_table
from casetally.sources.summary_table import SUMMARY_COLUMNS
from casetally.sources.tables import STATUS_LOG
from tests import golden
from tests.golden import JULY_1, JULY_2
from tests.support import (
    make_arrow_table,
    make_change,
    make_comment,
    append_input_files,
    make_df,
    order,
    status,
    to_sorted_tuples,
    parse_utc,
)

METRIC_COLUMNS = list(SUMMARY_COLUMNS)[:-2]
WRITE_AUDIT_COLUMNS = ("org_id", "report_date", "last_updated")
EARLIER = parse_utc("2026-07-03 05:30")
NOW = parse_utc("2026-07-06 05:30")


@pytest.fixture
def logs_with(spark, tmp_path):
    """Return a factory that appends rows to the golden logs and reads the accumulated logs."""
    append_input_files(tmp_path / "data", **golden.LOGS)
    return lambda **rows_by_log: ChangeLogs.read(
        spark, append_input_files(tmp_path / "data", **rows_by_log)
    )


@pytest.fixture
def stored(spark, table):
    """Return a table seeded with the golden summary."""
    rows = [
        (*row, EARLIER, f"{row[1]:%Y-%m}_summary") for row in golden.EXPECTED_SUMMARY
    ]
    records = (dict(zip(SUMMARY_COLUMNS, row, strict=True)) for row in rows)
    table.upsert(spark.createDataFrame(make_arrow_table(SUMMARY_COLUMNS, records)))
    return table


def get_keys_updated_at(table, timestamp):
    return [
        (org, day)
        for org, day, updated_at in to_sorted_tuples(table.read(), *WRITE_AUDIT_COLUMNS)
        if updated_at == timestamp
    ]


def list_partition_files(table, month):
    return sorted(Path(table.location.path, f"month={month}").iterdir())


def test_backfill_matches_golden_summary(logs_with, table):
    sync.backfill(logs_with(), table, NOW, golden.FIRST, golden.LAST)
    assert to_sorted_tuples(table.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY
    assert to_sorted_tuples(
        table.read().select("month_label", "last_updated").distinct()
    ) == [
        ("2026-06_summary", NOW),
        ("2026-07_summary", NOW),
    ]


def test_single_tenant_single_day_backfill_matches_range_backfill(logs_with, table):
    sync.backfill(logs_with().for_tenants(["A"]), table, NOW, JULY_1)
    assert to_sorted_tuples(table.read(), *METRIC_COLUMNS) == [
        golden.EXPECTED_SUMMARY[2]
    ]


def test_sync_upserts_target_rows_without_rewriting_other_partitions(logs_with, stored):
    june_files = list_partition_files(stored, "2026-06")
    logs = logs_with(status_log=[status("o04", "authorized")])
    sync.sync_date(logs.for_tenants(["A"]), stored, NOW, JULY_1)

    updated_row = (
        "A",
        JULY_1,
        8,
        7,
        50.0,
        "m5a, m5b, p2",
        5,
        1,
        0,
        3,
        62.5,
        3000,
        12100,
    )
    assert to_sorted_tuples(stored.read(), *METRIC_COLUMNS) == [
        *golden.EXPECTED_SUMMARY[:2],
        updated_row,
        *golden.EXPECTED_SUMMARY[3:],
    ]
    assert get_keys_updated_at(stored, NOW) == [("A", JULY_1)]
    assert list_partition_files(stored, "2026-06") == june_files


def test_day_with_all_orders_deleted_keeps_existing_row(logs_with, stored):
    logs = logs_with(order_log=[make_change(order_id="o10", change_type="DELETE")])
    sync.sync_date(logs, stored, NOW, JULY_2)
    assert to_sorted_tuples(stored.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY
    assert get_keys_updated_at(stored, NOW) == []


def test_monday_sync_defaults_to_friday_and_creates_month_partition(logs_with, stored):
    logs = logs_with(order_log=[order("new", "2026-08-07 05:00")])
    local_monday_start = parse_utc("2026-08-09 18:30")
    sync.sync_date(logs, stored, local_monday_start)
    assert get_keys_updated_at(stored, local_monday_start) == [("A", date(2026, 8, 7))]
    assert list_partition_files(stored, "2026-08")


def test_skip_weekends_and_require_cases_apply_to_explicit_weekend_date(
    logs_with, table
):
    saturday = date(2026, 6, 27)
    sync.sync_date(logs_with(), table, NOW, saturday)
    assert table.read().isEmpty()

    unfiltered_settings = Settings(skip_weekends=False, require_cases=False)
    sync.sync_date(logs_with(), table, NOW, saturday, unfiltered_settings)
    assert to_sorted_tuples(table.read(), "org_id", "cases_added") == [
        ("A", 1),
        ("B", 0),
    ]


def test_rolling_window_counts_calendar_days_and_includes_today(logs_with, stored):
    july_2 = parse_utc("2026-07-02 05:30")
    sync.sync_rolling(logs_with(), stored, july_2, days=2)
    assert get_keys_updated_at(stored, july_2) == [
        ("A", JULY_1),
        ("A", JULY_2),
        ("B", JULY_1),
    ]
    assert to_sorted_tuples(stored.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY


def test_failed_run_raises_and_preserves_stored_rows(logs_with, stored):
    logs = logs_with()
    failing_expr = when(col("order_id") == "o02", raise_error("unreadable")).otherwise(
        "new"
    )
    failing_df = logs.statuses.withColumn("master_auth_status", failing_expr)
    with pytest.raises(PySparkException, match="unreadable"):
        sync.sync_rolling(
            ChangeLogs(lambda log: failing_df if log is STATUS_LOG else logs[log]),
            stored,
            NOW,
        )
    assert len(get_keys_updated_at(stored, EARLIER)) == len(golden.EXPECTED_SUMMARY)


def test_interrupted_partition_overwrite_loses_no_rows(logs_with, stored, monkeypatch):
    original_replace_partitions = summary_table.replace_partitions

    def fail_during_overwrite(df, path, *partition_by):
        if path != stored.location.path:
            return original_replace_partitions(df, path, *partition_by)
        for file in list_partition_files(stored, "2026-07"):
            file.unlink()
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(summary_table, "replace_partitions", fail_during_overwrite)
        sync.sync_date(logs_with(), stored, NOW, JULY_2)
    assert not list_partition_files(stored, "2026-07")
    assert to_sorted_tuples(stored.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY

    sync.sync_date(logs_with(), stored, NOW, date(2026, 6, 1))
    assert list_partition_files(stored, "2026-07")
    assert to_sorted_tuples(stored.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY
    assert get_keys_updated_at(stored, NOW) == [("A", date(2026, 6, 1)), ("A", JULY_2)]


def test_run_requests_reports_every_outcome_and_isolates_invalid_requests(
    spark, logs_with, table
):
    requests_df = make_df(
        spark,
        "request_id bigint, org_id string, requested_at timestamp, args array<string>",
        [
            (1, "A", NOW, ["2026-07-02"]),
            (2, "A", EARLIER, ["backfill", "2026-07-01", "2026-07-02"]),
            (3, "B", NOW, ["backfill"]),
            (4, "B", NOW, ["rolling", "two"]),
            (5, "B", NOW, ["rolling", "0"]),
            (6, "b", NOW, ["2026-06-27"]),
            (7, "A", NOW, ["2026-06-27"]),
            (8, "B", NOW, ["2026-07-02"]),
        ],
    )
    outcomes = sync.run_requests(logs_with(), table, requests_df).toArrow()
    assert to_sorted_tuples(table.read(), *WRITE_AUDIT_COLUMNS) == [
        ("A", JULY_1, EARLIER),
        ("A", JULY_2, NOW),
    ]
    columns = ("request_id", "report_date", "outcome", "denial_value_usd", "reason")
    assert to_sorted_tuples(outcomes, *columns) == [
        (1, JULY_2, "replaced", 0, None),
        (2, JULY_1, "added", 3300, None),
        (2, JULY_2, "added", 0, None),
        (3, None, "rejected", None, "backfill needs a start date"),
        (4, None, "rejected", None, "the number of days must be one to four digits"),
        (5, None, "no_dates", None, None),
        (6, date(2026, 6, 27), "unknown_tenant", None, None),
        (7, date(2026, 6, 27), "weekend", None, None),
        (8, JULY_2, "no_cases", None, None),
    ]


def test_sync_reports_written_and_skipped_days(logs_with, stored):
    logs = logs_with(order_log=[order("new", "2026-07-03 05:00", org_id="B")])
    outcomes_df = sync.backfill(logs, stored, NOW, JULY_2, date(2026, 7, 4))
    assert to_sorted_tuples(
        outcomes_df, "org_id", "report_date", "outcome", "cases_added"
    ) == [
        ("A", JULY_2, "replaced", 1),
        ("A", date(2026, 7, 3), "no_cases", None),
        ("B", JULY_2, "no_cases", None),
        ("B", date(2026, 7, 3), "added", 1),
    ]


def test_failed_scheduled_run_does_not_block_next_run(logs_with, table, monkeypatch):
    attempted_days = []

    def fail_on_july_2(logs, table, run_time, rules):
        attempted_days.append(run_time.day)
        if run_time.day == 2:
            raise OSError("storage is down")

    monkeypatch.setattr(sync, "sync_rolling", fail_on_july_2)
    with pytest.raises(ExceptionGroup) as exc_info:
        sync.catch_up_schedule(logs_with(), table, JULY_1, date(2026, 7, 3))
    assert len(exc_info.value.exceptions) == 1

    # Rerunning a completed day, or retrying the failed day after a later one has run, is a no-op.
    sync.catch_up_schedule(logs_with(), table, JULY_1, date(2026, 7, 3))
    assert attempted_days == [1, 2, 3]


@pytest.mark.parametrize("first_run", [refresh_changed, sync.backfill])
def test_incremental_refresh_propagates_key_only_delete_to_later_days(
    logs_with, table, first_run
):
    first_run(logs_with(), table, EARLIER, golden.FIRST, golden.LAST)
    logs = logs_with(
        order_log=[
            make_change("2026-07-05 00:00", order_id="o11", change_type="DELETE")
        ]
    )
    refresh_changed(logs, table, NOW, golden.FIRST, golden.LAST)

    # June 1 keeps its row after its only order is deleted. On July 1, o02 is no longer a repeat.
    assert get_keys_updated_at(table, NOW) == [("A", JULY_1)]
    assert [row[3] for row in to_sorted_tuples(table.read(), *METRIC_COLUMNS)] == [
        1,
        1,
        8,
        0,
        1,
    ]
    assert Progress.best_for(table, JULY_1, JULY_1).applied["order_log"] == parse_utc(
        "2026-07-05 00:00"
    )

    rows_before = to_sorted_tuples(table.read())
    refresh_changed(
        logs, table, parse_utc("2026-07-07 05:30"), golden.FIRST, golden.LAST
    )
    assert to_sorted_tuples(table.read()) == rows_before


def test_incremental_refresh_computes_new_days_when_range_expands(logs_with, table):
    # These later rows advance every log's high-water mark past the July 2 orders.
    later_fields = {"at": "2026-07-01 07:00", "org_id": "C"}
    logs = logs_with(
        **dict.fromkeys(
            golden.LOGS, [make_change(id="x", order_id="x", **later_fields)]
        )
    )
    refresh_changed(logs, table, EARLIER, date(2026, 6, 2), JULY_1)
    refresh_changed(logs, table, NOW, golden.FIRST, golden.LAST)
    assert to_sorted_tuples(table.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY
    assert get_keys_updated_at(table, NOW) == [("A", date(2026, 6, 1)), ("A", JULY_2)]


def test_refresh_without_saved_progress_updates_only_changed_rows(logs_with, stored):
    sync.backfill(
        logs_with().for_tenants(["A"]), stored, EARLIER, golden.FIRST, golden.LAST
    )
    assert Progress.best_for(stored, golden.FIRST, golden.LAST) is None
    logs = logs_with(status_log=[status("o09", "authorized", org_id="B")])
    refresh_changed(logs, stored, NOW, golden.FIRST, golden.LAST)
    assert get_keys_updated_at(stored, NOW) == [("B", JULY_1)]


def test_moved_comment_affects_only_old_and_new_order_dates(logs_with):
    logs = logs_with(
        comment_log=[make_comment("c4", "o11", "denial", at="2026-07-05 00:00")]
    )
    new_changes = logs.where(col("ingested_at") > EARLIER)
    assert to_sorted_tuples(find_affected_days(logs, new_changes)) == [
        ("A", date(2026, 6, 1)),
        ("A", JULY_1),
    ]


def test_sync_from_snapshots_matches_sync_from_logs(spark, logs_with, table, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path / "snapshots"))
    snapshots.merge(logs_with())
    sync.backfill(snapshots.logs(), table, NOW, golden.FIRST, golden.LAST)
    assert to_sorted_tuples(table.read(), *METRIC_COLUMNS) == golden.EXPECTED_SUMMARY
    with pytest.raises(ValueError, match="no earlier versions"):
        sync.run_scheduled(snapshots.logs(), table, JULY_2)
