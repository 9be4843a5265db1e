"""Shuffle cost tests for the dashboard stream and its onboarding."""

from datetime import date

from casetally import ChangeLogs
from casetally.sources.files import Location
from casetally.sources.keyed_table import SMALL_LOOKUP_THRESHOLD, KeyedTable
from casetally.streaming.dashboard import DashboardStream
from casetally.streaming.onboarding import OnboardedDashboard
from tests.support import (
    chart,
    append_input_files,
    order,
    status,
    to_sorted_tuples,
    parse_utc,
)
from tests.test_plans import make_prior_year_logs, count_shuffled_rows

NUM_RECORDS = 4000


def test_onboarding_ranks_history_once_for_state_and_backfill(spark, tmp_path):
    logs = ChangeLogs.read(
        spark, append_input_files(tmp_path / "data", **make_prior_year_logs())
    )
    job = OnboardedDashboard(
        spark, str(tmp_path / "job"), date(2024, 1, 1), date(2026, 7, 6)
    )
    assert (
        count_shuffled_rows(
            spark, lambda: job.load_history(logs, parse_utc("2026-07-02"))
        )
        < 2.5 * NUM_RECORDS
    )
    daily_denials = to_sorted_tuples(job.summary.read(), "report_date", "denial_count")
    assert daily_denials == [(date(2024, 7, 1), 200), (date(2025, 7, 1), 200)]


def test_large_lookup_does_not_shuffle_unmatched_rows(spark, tmp_path, no_broadcasts):
    table = KeyedTable(Location(spark, str(tmp_path)), {"id": "bigint"}, ["id"])
    table.write(0, spark.range(20 * SMALL_LOOKUP_THRESHOLD))
    keys_df = spark.range(SMALL_LOOKUP_THRESHOLD + 1)
    matched_rows = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: matched_rows.extend(to_sorted_tuples(table.lookup(keys_df, 1))),
        )
        < 4 * SMALL_LOOKUP_THRESHOLD
    )
    assert matched_rows == to_sorted_tuples(keys_df)


def test_lookup_with_page_skipping_returns_complete_rows(spark, tmp_path):
    columns = {"id": "string", "at": "bigint", "text": "string"}
    table = KeyedTable(Location(spark, str(tmp_path)), columns, ["id"])
    df = spark.range(150_000).selectExpr(
        "concat('o-', id) AS id",
        "id AS at",
        "IF(id % 3 = 0, NULL, md5(string(id))) AS text",
    )
    table.write(0, df)
    subset_df = df.where("at % 5003 = 0")
    assert to_sorted_tuples(
        table.lookup(subset_df.select("id"), 1)
    ) == to_sorted_tuples(subset_df)


def test_batch_stores_records_in_one_shuffle_and_skips_unaffected_records(
    spark, tmp_path, no_broadcasts
):
    job = DashboardStream(spark, str(tmp_path / "job"))

    def measure_batch_cost(batch_id: int, **log_rows) -> int:
        logs = ChangeLogs.read(
            spark, append_input_files(tmp_path / str(batch_id), **log_rows)
        )
        return count_shuffled_rows(
            spark, lambda: job.apply(job.changes(logs), batch_id)
        )

    # One shuffle ranks and stores the records, one joins them, and two aggregate the 1,000 cases.
    assert measure_batch_cost(0, **make_prior_year_logs()) < 1.05 * (
        2 * NUM_RECORDS + 2 * 1000
    )
    status_updates = [status(f"old{i}", "authorized") for i in range(0, 100, 5)]
    # The 200 cases of the restated day are looked up and re-aggregated.
    assert measure_batch_cost(1, status_log=status_updates) < NUM_RECORDS / 3
    assert to_sorted_tuples(job.read(), "report_date", "authorized_count")[0] == (
        date(2021, 7, 1),
        20,
    )


def test_stored_records_have_no_redundant_ids_or_values(spark, tmp_path):
    log_rows = {
        "order_log": [order("o1", assigned_to_name=None)],
        "status_log": [status("o1", "denied")],
        "demographics_log": [chart("d1", "o1", "m1")],
    }
    job = DashboardStream(spark, str(tmp_path / "job"))
    job.apply(
        job.changes(
            ChangeLogs.read(spark, append_input_files(tmp_path / "data", **log_rows))
        ),
        0,
    )

    stored_df = spark.read.parquet(job.records.location.path, recursiveFileLookup=True)
    cells = [cell for row in to_sorted_tuples(stored_df) for cell in row]
    # Four records: the order, its status, and the demographics keyed by their own id and by order id.
    assert [cells.count(value) for value in ("o1", "d1", "m1")] == [4, 2, 1]
    assert to_sorted_tuples(job.read(), "non_allotted_mrns", "denial_count") == [
        ("m1", 1)
    ]


def test_elided_values_are_restored_alongside_files_written_without_elision(
    spark, tmp_path
):
    location = Location(spark, str(tmp_path))
    columns = {"id": "bigint", "parent": "bigint"}
    df = spark.range(4).selectExpr("id", "array(0L, 0L, NULL, 3L)[id] AS parent")
    KeyedTable(location, columns, columns, ["id"]).write(0, df)
    table = KeyedTable(location, columns, columns, ["id"], echoes={"parent": "id"})
    table.write(1, df.where("id < 3"))

    assert to_sorted_tuples(table.written(1), *columns) == [(0, 0), (1, 0), (2, None)]
    assert (
        to_sorted_tuples(table.read())
        == to_sorted_tuples(table.lookup(df.select("id"), 2))
        == to_sorted_tuples(df)
    )
