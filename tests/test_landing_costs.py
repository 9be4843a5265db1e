"""Shuffle cost tests for the landing job."""

from casetally import ChangeLogs
from casetally.jobs.landing import LandingStore
from tests.support import assert_same_rows, append_input_files, status
from tests.test_plans import count_shuffled_rows


def measure_landing_cost(spark, tmp_path, rows) -> int:
    logs = ChangeLogs.read(
        spark, append_input_files(tmp_path / "data", status_log=rows)
    )
    store = LandingStore(spark, str(tmp_path / "store"))
    shuffled_row_count = count_shuffled_rows(spark, lambda: store.land(logs))
    assert_same_rows(store.logs().statuses, logs.statuses.distinct())
    return shuffled_row_count


def test_deduplicates_and_partitions_by_tenant_in_one_shuffle(spark, tmp_path):
    rows = [status(f"o{i}", "new", org_id=("A", "B", None)[i % 3]) for i in range(1000)]
    rows += [*rows[:50], rows[0] | {"master_auth_status": None}]
    assert measure_landing_cost(spark, tmp_path, rows) < 1.1 * len(rows)


def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, tmp_path, eager_splitting
):
    rows = [status("o1", "new")] * 5000 + [status("o2", "new")] * 2
    assert measure_landing_cost(spark, tmp_path, rows) < 50
