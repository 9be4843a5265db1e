"""Test the physical plan properties that determine scalability on large inputs."""

import re
import uuid
from datetime import date

import pytest
from pyspark.sql.functions import lit

from casetally.jobs.snapshots import SnapshotStore
from casetally.plans.figures import compute_metrics_for_range
from casetally.queries import cases, dashboard, feed, history, value, workload
from casetally.queries._shared import compute_backfill_rows
from casetally.run import Run
from casetally.sources.logs import ChangeLogs
from tests import golden
from tests.support import (
    chart,
    make_comment,
    append_input_files,
    order,
    status,
    to_sorted_tuples,
)


def get_formatted_plan(df) -> str:
    query_execution = df._jdf.queryExecution()
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    )


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("first", [date(2026, 7, 6), date(2020, 1, 1)])
def test_sync_scans_each_log_once_regardless_of_date_range(spark, messy, first):
    backfill_df = compute_backfill_rows(spark, messy, Run(first=first))
    assert parse_operators(get_formatted_plan(backfill_df)).count("Scan") == 4


def count_shuffled_rows(spark, action) -> int:
    """Run ``action`` and return the total shuffle records written by its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Long-running sessions evict skipped stages immediately. No completed stage may be missing.
    retained_stages = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    num_completed = sum(
        stage.status().name() == "COMPLETE" for stage in retained_stages
    )
    assert num_completed == sum(
        status_store.job(job_id).numCompletedStages() for job_id in job_ids
    )
    return sum(stage.shuffleWriteRecords() for stage in retained_stages)


def compute_july_first_metrics(logs: ChangeLogs):
    return compute_metrics_for_range(
        logs, lit(golden.JULY_1), lit(golden.JULY_1), narrow=True
    )


def make_prior_year_logs() -> dict[str, list]:
    keys = [f"old{i}" for i in range(1000)]
    return {
        "order_log": [
            order(key, f"{2021 + i % 5}-07-01 05:00") for i, key in enumerate(keys)
        ],
        "status_log": [status(key, "denied") for key in keys],
        "demographics_log": [chart(key, key, key) for key in keys],
        "comment_log": [make_comment(key, key, "denial") for key in keys],
    }


def test_historical_orders_do_not_inflate_single_day_sync_shuffle(spark, tmp_path):
    def append_and_measure_shuffle(log_rows) -> int:
        logs = ChangeLogs.read(spark, append_input_files(tmp_path, **log_rows))
        return count_shuffled_rows(
            spark, lambda: compute_july_first_metrics(logs).collect()
        )

    baseline = append_and_measure_shuffle(golden.LOGS)
    assert (
        0
        < baseline
        <= append_and_measure_shuffle(make_prior_year_logs())
        <= 1.1 * baseline
    )


def test_snapshot_sync_prunes_month_partitions_outside_window(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path / "state"))
    second_batch = make_prior_year_logs()
    second_batch["order_log"] += [order("o09", "2021-01-04 05:00", org_id="B")]
    for name, log_rows in (("first", golden.LOGS), ("second", second_batch)):
        store.merge(
            ChangeLogs.read(spark, append_input_files(tmp_path / name, **log_rows))
        )

    metrics_df = compute_july_first_metrics(store.logs())
    partition_filters = re.findall(
        r"PartitionFilters: .*created_month.*", get_formatted_plan(metrics_df)
    )
    assert len(partition_filters) == 2
    assert all(
        ">= 2026-05-01" in filters and "<= 2026-07-03" in filters
        for filters in partition_filters
    )
    assert count_shuffled_rows(spark, metrics_df.collect) < 200
    # Tenant B's only order was moved to a month partition that is pruned.
    assert to_sorted_tuples(metrics_df, "org_id", "unique_cases_added") == [("A", 7)]


def test_tenant_filter_is_pushed_down_and_unused_columns_are_pruned(spark, messy):
    plan = get_formatted_plan(
        dashboard.daily_summary(spark, messy, Run(tenants=("A",)))
    )
    pushed_filters = re.findall(r"PushedFilters: .*", plan)
    assert len(pushed_filters) == parse_operators(plan).count("Scan")
    assert all("EqualTo(org_id,A)" in filters for filters in pushed_filters)
    assert not re.search("comment_text|ingested_at", plan)


def test_versions_are_deduplicated_before_shuffle(spark, messy):
    operators = parse_operators(get_formatted_plan(feed.order_snapshot(spark, messy)))
    assert operators.index("WindowGroupLimit") < operators.index("Exchange")


def test_joins_reuse_snapshot_partitioning(spark, messy):
    # One shuffle for each of the three logs, and one to repartition child records by order.
    for report in (cases.case_rows, value.cohort_scan_rows):
        assert (
            parse_operators(get_formatted_plan(report(spark, messy))).count("Exchange")
            == 4
        )


@pytest.mark.parametrize(
    "report",
    [
        dashboard.daily_summary,
        dashboard.next_morning_summary,
        feed.orphan_records,
        history.assignee_at_decision,
        history.daily_pending_backlog,
        history.resubmissions_after_denial,
        value.scan_value_totals,
        workload.unworked_orders_alert,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_log_broadcasts(spark, messy, report):
    operators = " ".join(parse_operators(get_formatted_plan(report(spark, messy))))
    assert not re.search("Python|Arrow|Cartesian|Broadcast", operators)
