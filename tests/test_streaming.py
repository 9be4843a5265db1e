"""Tests for each streaming job with messy, out-of-order input, per-batch restarts and replays."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path

import pytest

from casetally import ChangeLogs, Settings
from casetally.queries.streams import refresh_stream
from casetally.run import RUN_TIME
from casetally.streaming.activity import HourlyChanges, WorkSessions
from casetally.streaming.dashboard import DashboardStream
from casetally.streaming.denials import DenialAlerts, UndocumentedDenials
from casetally.streaming.job import STATE_STORE_CONF, StreamJob
from casetally.streaming.onboarding import OnboardedDashboard
from casetally.streaming.orders import AssignmentBreaches, CurrentOrders, StatusCounts
from tests import golden
from tests.messy import generate_messy_data
from tests.support import (
    LOG_NAMES,
    assert_same_rows,
    make_change,
    append_input_files,
    expected,
    to_sorted_tuples,
    parse_utc,
)

JOBS = {
    "weekday_figures": DashboardStream,
    "stream_current_orders": CurrentOrders,
    "stream_status_counts": StatusCounts,
    "stream_hourly_changes": HourlyChanges,
    "stream_denial_alerts": DenialAlerts,
    "stream_undocumented_denials": UndocumentedDenials,
    "stream_assignment_breaches": AssignmentBreaches,
    "stream_work_sessions": WorkSessions,
}

# The rows are in random order, so each micro-batch mixes old and new versions. The last batch is
# small so that it cannot mask a missed dependency by forcing everything to be recomputed.
MICRO_BATCH_RANGES = [(0.0, 0.5), (0.4, 0.98), (0.98, 1.0)]


def crash_before_checkpoint_commit(job: StreamJob, logs: ChangeLogs) -> None:
    """Fail the stream after it writes its tables but before it commits the checkpoint."""
    original_apply = job.apply

    def apply_then_crash(batch, batch_id):
        original_apply(batch, batch_id)
        raise InterruptedError("power cut")

    job.apply = apply_then_crash
    with pytest.raises(Exception, match="power cut"):
        job.catch_up(logs)


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    """Run each job through all batches and map its report name to a future of (data_dir, job)."""
    data = generate_messy_data(seed=3)

    def run_batches(job_type: type[StreamJob], root: Path):
        for batch_index, (start, stop) in enumerate(MICRO_BATCH_RANGES):
            rows_by_log = {
                name: data[name][
                    int(start * len(data[name])) : int(stop * len(data[name]))
                ]
                for name in LOG_NAMES
            }
            data_dir = append_input_files(root / "data", **rows_by_log)
            logs = ChangeLogs.stream(spark, data_dir)
            if batch_index == 1:
                crash_before_checkpoint_commit(job_type(spark, str(root / "job")), logs)
            job = job_type(spark, str(root / "job")).catch_up(logs)
        return data_dir, job

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_batches, job_type, tmp_path_factory.mktemp(name))
            for name, job_type in JOBS.items()
        }


@pytest.mark.parametrize("report", JOBS)
def test_output_is_unaffected_by_batching_restarts_and_replays(finished, report):
    data_dir, job = finished[report].result()
    has_deadline = isinstance(job, UndocumentedDenials | AssignmentBreaches)
    result_df = job.read(RUN_TIME) if has_deadline else job.read()
    assert_same_rows(result_df.drop("last_updated"), expected(data_dir, report))


def test_uses_rocksdb_state_store_without_changing_session_conf(spark, tmp_path):
    logs = ChangeLogs.stream(
        spark, append_input_files(tmp_path / "data", **golden.LOGS)
    )
    CurrentOrders(spark, str(tmp_path / "job")).catch_up(logs)
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "job/checkpoint/offsets/0").read_text()
    )
    assert all(spark.conf.get(key, None) is None for key in STATE_STORE_CONF)


def test_outbox_has_exactly_one_notice_per_order(finished):
    _, job = finished["stream_denial_alerts"].result()
    assert to_sorted_tuples(job.notices(), "org_id", "order_id") == to_sorted_tuples(
        job.read(), "org_id", "order_id"
    )
    assert len(Counter(to_sorted_tuples(job.notices(), "batch"))) > 1


def test_dashboard_stream_reads_single_file_logs(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    result_df = refresh_stream(spark, data_dir)
    assert_same_rows(
        result_df.drop("last_updated"), expected(data_dir, "weekday_figures")
    )
    assert result_df.where("last_updated IS NULL").isEmpty()


def test_delete_restates_only_days_whose_lookback_includes_the_order(spark, tmp_path):
    def append_and_run(**rows_by_log):
        logs = ChangeLogs.stream(
            spark, append_input_files(tmp_path / "data", **rows_by_log)
        )
        return DashboardStream(spark, str(tmp_path / "job")).catch_up(logs)

    rows_before = to_sorted_tuples(append_and_run(**golden.LOGS).summary.read())
    job = append_and_run(order_log=[make_change(order_id="o11", change_type="DELETE")])

    updated_rows = set(to_sorted_tuples(job.summary.read())) - set(rows_before)
    assert {row[:4] for row in updated_rows} == {("A", golden.JULY_1, 8, 8)}
    empty_day = (date(2026, 6, 1),)
    assert empty_day in to_sorted_tuples(job.summary.read(), "report_date")
    assert empty_day not in to_sorted_tuples(job.read(), "report_date")


def test_emptied_day_reports_zero_when_require_cases_is_disabled(spark, tmp_path):
    job = DashboardStream(spark, str(tmp_path / "job"), Settings(require_cases=False))
    for rows_by_log in (
        golden.LOGS,
        {"order_log": [make_change(order_id="o10", change_type="DELETE")]},
    ):
        job.catch_up(
            ChangeLogs.stream(
                spark, append_input_files(tmp_path / "data", **rows_by_log)
            )
        )
    expected_rows = [
        (org, day, cases * (day != golden.JULY_2))
        for org, day, cases, *_ in golden.EXPECTED_SUMMARY
    ]
    assert (
        to_sorted_tuples(job.read(), "org_id", "report_date", "cases_added")
        == expected_rows
    )


def test_onboarding_backfills_then_streams_and_recovers_from_crash(
    spark, messy, tmp_path
):
    def make_job() -> OnboardedDashboard:
        return OnboardedDashboard(
            spark, str(tmp_path), date(2026, 3, 1), date(2026, 7, 6)
        )

    batch_logs = ChangeLogs.read(spark, messy)
    streaming_logs = ChangeLogs.stream(spark, messy)
    with pytest.raises(ValueError, match="load the history"):
        make_job().catch_up(streaming_logs)
    cutover = parse_utc("2026-06-22 05:30")
    make_job().load_history(batch_logs, cutover)
    make_job().load_history(batch_logs, RUN_TIME)
    assert set(to_sorted_tuples(make_job().summary.read(), "last_updated")) == {
        (cutover,)
    }

    crash_before_checkpoint_commit(make_job(), streaming_logs)
    result_df = make_job().catch_up(streaming_logs).read().drop("last_updated")
    assert_same_rows(
        result_df, expected(messy, "backfill").drop_columns("last_updated")
    )
