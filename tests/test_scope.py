"""Test filtering the logs to a date window that contains a large number of orders."""

from casetally import ChangeLogs
from casetally.operators import key_filter
from casetally.sources import scratch
from tests import golden
from tests.support import assert_same_rows, append_input_files, order
from tests.test_plans import (
    compute_july_first_metrics,
    make_prior_year_logs,
    count_shuffled_rows,
)


def test_historical_orders_are_filtered_when_keys_exceed_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 1)
    append_input_files(tmp_path, **golden.LOGS)
    logs = ChangeLogs.read(
        spark, append_input_files(tmp_path, **make_prior_year_logs())
    )
    assert (
        count_shuffled_rows(spark, lambda: compute_july_first_metrics(logs).collect())
        < 300
    )


def test_saturated_key_filter_does_not_change_metrics(spark, tmp_path, monkeypatch):
    append_input_files(tmp_path, **golden.LOGS)
    append_input_files(tmp_path, order_log=[order(f"new{i}") for i in range(100)])
    logs = ChangeLogs.read(
        spark, append_input_files(tmp_path, **make_prior_year_logs())
    )
    expected_metrics = compute_july_first_metrics(logs).toArrow()
    monkeypatch.setattr(key_filter, "BLOCKS", 1)
    assert_same_rows(compute_july_first_metrics(logs), expected_metrics)
