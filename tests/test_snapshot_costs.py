"""Tests for the shuffle cost of merging into and reading the current-state tables."""

from casetally import ChangeLogs
from casetally.jobs.snapshots import SnapshotStore
from casetally.sources.scratch import scratch_scope
from tests.support import (
    make_comment,
    append_input_files,
    order,
    status,
    to_sorted_tuples,
)
from tests.test_plans import make_prior_year_logs, count_shuffled_rows


def test_initial_merge_shuffles_each_record_once(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "state"))
    batch = ChangeLogs.read(
        spark, append_input_files(tmp_path / "load", **make_prior_year_logs())
    )
    assert (
        count_shuffled_rows(spark, lambda: store.merge(batch))
        == store.logs().stacked().count()
        == 4000
    )


def test_incremental_merge_shuffles_only_matching_stored_records(
    spark, tmp_path, no_broadcasts
):
    def make_batch(auth_status: str, num_orders: int) -> ChangeLogs:
        rows = [status(f"o{i}", auth_status) for i in range(num_orders)]
        return ChangeLogs.read(
            spark, append_input_files(tmp_path / auth_status, status_log=rows)
        )

    store = SnapshotStore(spark, str(tmp_path / "state"))
    store.merge(make_batch("pending", 30_000))
    # Each record is shuffled once for the key filter, once as a new row and once as a stored row.
    assert (
        count_shuffled_rows(spark, lambda: store.merge(make_batch("denied", 2000)))
        <= 3 * 2000
    )
    counts_df = store.logs().statuses.groupBy("master_auth_status", "writes").count()
    assert to_sorted_tuples(counts_df) == [("denied", 2, 2000), ("pending", 1, 28_000)]


def test_full_state_read_shuffles_only_updated_records(spark, tmp_path, no_broadcasts):
    store = SnapshotStore(spark, str(tmp_path / "state"))
    history = make_prior_year_logs()
    updates = {"status_log": [status(f"old{i}", "authorized") for i in range(50)]}
    for batch_name, rows_by_log in (("first", history), ("second", updates)):
        store.merge(
            ChangeLogs.read(
                spark, append_input_files(tmp_path / batch_name, **rows_by_log)
            )
        )

    write_counts = []
    # Each updated record is shuffled once for the key filter and once for each of its two rows.
    num_shuffled = count_shuffled_rows(
        spark,
        lambda: write_counts.extend(to_sorted_tuples(store.logs().stacked(), "writes")),
    )
    assert num_shuffled <= 3 * 50
    assert write_counts == [(1,)] * 3950 + [(2,)] * 50


def test_full_state_read_deduplicates_moved_and_null_id_records(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "state"))
    for batch_name, month, parent_id in (
        ("here", "05", None),
        ("away", "06", "o1"),
        ("back", "05", None),
    ):
        rows_by_log = {
            "order_log": [order("o1", f"2026-{month}-04 05:00", uuid=batch_name)],
            "status_log": [status(None, "pending", uuid=batch_name)],
            "comment_log": [make_comment("c1", parent_id, "note", uuid=batch_name)],
        }
        store.merge(
            ChangeLogs.read(
                spark, append_input_files(tmp_path / batch_name, **rows_by_log)
            )
        )

    with scratch_scope():
        state_df = store.logs().stacked()
    expected_rows = [(None, "back", 1), ("c1", "back", 3), ("o1", "back", 3)]
    assert to_sorted_tuples(state_df, "record_id", "uuid", "writes") == expected_rows
