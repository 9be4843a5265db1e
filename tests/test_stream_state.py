"""Tests for streaming state partitioning."""

import math

from casetally import ChangeLogs
from casetally.session import get_shuffle_partitions
from casetally.streaming.activity import WorkSessions
from tests.support import append_input_files, status, to_sorted_tuples


def test_state_partition_count_scales_with_initial_backlog_and_survives_restart(
    spark, tmp_path, monkeypatch
):
    def run_stream() -> WorkSessions:
        logs = ChangeLogs.stream(spark, str(tmp_path / "data")).for_tenants(["A"])
        return WorkSessions(spark, str(tmp_path / "job")).catch_up(logs)

    status_rows = [status(f"o{i}", "new") for i in range(100)]
    append_input_files(tmp_path / "data", status_log=status_rows)
    files = [
        *tmp_path.glob("data/status_log*/*"),
        *tmp_path.glob("data/comment_log*/*"),
    ]
    default_partitions = get_shuffle_partitions(spark)
    bytes_per_partition = math.ceil(
        sum(file.stat().st_size for file in files) / (default_partitions + 3)
    )
    monkeypatch.setattr(
        "casetally.streaming.job.STATE_PARTITION_BYTES", bytes_per_partition
    )
    run_stream()
    append_input_files(
        tmp_path / "data",
        status_log=[*status_rows, status("o0", "new", at="2026-07-01 06:10")],
    )

    sessions_df = run_stream().read()
    assert to_sorted_tuples(sessions_df.groupBy("status_touches").count()) == [
        (1, 99),
        (2, 1),
    ]
    assert (
        len(list(tmp_path.glob("job/checkpoint/state/0/[0-9]*")))
        == default_partitions + 3
    )
    assert get_shuffle_partitions(spark) == default_partitions
