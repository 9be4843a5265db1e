"""Boundary tests for reports, using small synthetic inputs and hand-computed expected results.

Local time is UTC+05:30, so the 11:00 sync runs at 05:30 UTC and a local day begins at 18:30 UTC.
"""

from datetime import date, timedelta

import pytest

from casetally import ChangeLogs
from casetally.plans.feed_health import detect_outages
from casetally.queries import dashboard, feed, history, steps, workload
from casetally.run import Run
from tests import golden
from tests.support import (
    make_change,
    chart,
    make_comment,
    append_input_files,
    order,
    status,
    to_sorted_tuples,
    parse_utc,
)


@pytest.fixture
def rows_of(spark, tmp_path):
    return lambda report, run=Run(), **logs: to_sorted_tuples(
        report(spark, append_input_files(tmp_path, **logs), run)
    )


def test_status_history_keeps_zero_length_intervals_and_closes_interval_on_delete(
    rows_of,
):
    july_1, july_2, july_3, july_4, july_5 = (
        f"2026-07-0{day} 00:00" for day in range(1, 6)
    )
    versions = [
        status("o", "undated", source_timestamp=None),
        status("o", "new", at=july_1),
        status("o", " NEW", at=july_2),
        status("o", "pending", at=july_3),
        status("o", "denied", at=july_3),
        status("o", None, at=july_4, change_type="DELETE"),
        status("o", "denied", at=july_5),
    ]
    assert rows_of(history.status_history, status_log=versions * 2) == [
        ("A", "o", 1, "new", parse_utc(july_1), parse_utc(july_3), 2),
        ("A", "o", 2, "pending", parse_utc(july_3), parse_utc(july_3), 1),
        ("A", "o", 3, "denied", parse_utc(july_3), parse_utc(july_4), 1),
        ("A", "o", 4, "denied", parse_utc(july_5), None, 1),
    ]


def test_next_morning_summary_includes_rows_ingested_exactly_at_cutoff(rows_of):
    cutoff = "2026-07-02 05:30"
    after_cutoff = "2026-07-02 05:30:00.000001"
    assert rows_of(
        dashboard.next_morning_summary,
        order_log=[
            order("a"),
            order("b"),
            order("b", "2026-07-02 05:00", at=after_cutoff),
        ],
        status_log=[
            status("a", "authorized", at=cutoff),
            status("b", "pending", at=after_cutoff),
        ],
        comment_log=[make_comment("c", "a", "denial", at=cutoff)],
    ) == [
        ("A", date(2026, 7, 1), 2, 1, 0, 0, 1),
        ("A", date(2026, 7, 2), 1, 0, 0, 1, 0),
    ]


def test_restatement_diff_compares_two_cutoffs_and_treats_missing_day_as_zero(rows_of):
    old_cutoff = "2026-06-29 05:30"
    new_cutoff = "2026-07-06 05:30"
    after_cutoff = "2026-07-06 05:30:00.000001"
    orders = [
        order("sunday", "2026-06-28 18:29:59", at=old_cutoff),
        order("monday", "2026-06-28 18:30", at=new_cutoff),
        order("gone", "2026-06-01 05:00", at=old_cutoff),
        make_change(new_cutoff, order_id="gone", change_type="DELETE"),
    ]
    statuses = [
        status("sunday", "denied", at=new_cutoff),
        status("sunday", "authorized", at=after_cutoff),
    ]
    assert rows_of(
        dashboard.restatement_diff, order_log=orders, status_log=statuses
    ) == [
        ("A", date(2026, 6, 1), "cases_added", 1, 0, -1),
        ("A", date(2026, 6, 1), "unique_cases_added", 1, 0, -1),
        ("A", date(2026, 6, 28), "denial_count", 0, 1, 1),
        ("A", date(2026, 6, 28), "denial_value_usd", 0, 3000, 3000),
        ("A", date(2026, 6, 28), "total_scans_value_usd", 0, 3000, 3000),
    ]


def test_resubmission_window_includes_exactly_720_hours_after_denial(rows_of):
    denied_at = "2026-05-01 00:00"
    window_end = "2026-05-31 00:00"
    orders = [
        *(
            order(key, "2026-04-01 00:00", patient_id=mrn)
            for key, mrn in ["a1", "b2", ("c", None)]
        ),
        order("with the denial", denied_at, patient_id="1"),
        order("y", window_end, patient_id="1"),
        order("x", window_end, patient_id="1"),
        order("too late", f"{window_end}:00.000001", patient_id="2"),
        order("other scan", window_end, patient_id="2", regimen_name="mri"),
        order("nobody's", window_end, patient_id=None),
    ]
    statuses = [
        *(status(key, "denied", at=denied_at) for key in "abc"),
        status("x", "Pending"),
    ]
    assert rows_of(
        history.resubmissions_after_denial, order_log=orders, status_log=statuses
    ) == [
        ("A", "a", parse_utc(denied_at), "x", parse_utc(window_end), "pending"),
        ("A", "b", parse_utc(denied_at), None, None, None),
        ("A", "c", parse_utc(denied_at), None, None, None),
    ]


def test_missed_deletes_reports_only_newer_deletes_with_null_or_different_tenant(
    rows_of,
):
    def make_delete(order_id: str, tenant: str | None, **overrides):
        return make_change(
            order_id=order_id, org_id=tenant, **{"change_type": "DELETE"} | overrides
        )

    orders = [
        *(
            order("missed", uuid="live"),
            make_delete("missed", "B"),
            make_delete("missed", None, uuid="last"),
        ),
        *(make_delete("older", None), order("older")),
        *(order("own"), make_delete("own", "A"), make_delete("own", None)),
        *(order("lower"), make_delete("lower", None, change_type="delete")),
    ]
    expected_rows = [("order_log", "A", "missed", "live", "last", None)]
    assert rows_of(feed.missed_deletes, order_log=orders) == expected_rows


def test_orphan_records_get_first_matching_reason(rows_of):
    orders = [
        order("live"),
        order("gone", change_type="DELETE"),
        order("gone", org_id="B"),
    ]
    assert rows_of(
        feed.orphan_records,
        order_log=[*orders, order("homeless", org_id=None)],
        status_log=[
            status("live", "new"),
            status("gone", "new"),
            status("x", "new", org_id=None),
        ],
        demographics_log=[chart("d1", None, "m"), chart("d2", "homeless", "m")],
        comment_log=[
            make_comment("c1", "x", "note"),
            make_comment("c2", "x", "note", change_type="DELETE"),
        ],
    ) == [
        ("comment_log", "A", "c1", "x", "order_unknown"),
        ("demographics_log", "A", "d1", None, "no_order_id"),
        ("demographics_log", "A", "d2", "homeless", "other_tenant"),
        ("status_log", "A", "gone", "gone", "order_deleted"),
    ]


def test_cohort_maturation_uses_local_days_through_yesterday(rows_of):
    orders = [order(key, "2026-07-02 05:00") for key in "ab"] + [
        order("c", "2026-07-05 05:00")
    ]
    statuses = [
        status("a", "authorized", at="2026-07-02 18:29:59"),
        status("b", "denied", at="2026-07-02 18:30"),
    ]
    assert rows_of(
        history.cohort_maturation, order_log=orders, status_log=statuses
    ) == [
        ("A", date(2026, 6, 29), 0, 3, 1, 1 / 3),
        ("A", date(2026, 6, 29), 1, 2, 2, 1.0),
        ("A", date(2026, 6, 29), 3, 2, 2, 1.0),
    ]


def test_turnaround_ends_at_first_decision_and_business_days_exclude_weekends(rows_of):
    decision_days = {
        "at once": 26,
        "saturday": 27,
        "monday": 29,
        "tuesday": 30,
        "too early": 25,
    }
    statuses = [
        status(key, "denied", at=f"2026-06-{day} 05:00")
        for key, day in decision_days.items()
    ]
    assert rows_of(
        history.turnaround_tab,
        order_log=[order(key, "2026-06-26 05:00") for key in decision_days],
        status_log=[
            *statuses,
            status("monday", "authorized"),
            status("too early", "authorized"),
        ],
    ) == [("A", "2026-06", 4, (0 + 24 + 72 + 96) / 4, 24, 96, (0 + 0 + 1 + 2) / 4)]


def test_decision_on_date_of_service_is_not_late(rows_of):
    order_ids = ("in time", "late", "open", "cancelled")
    orders = [order(key, date_of_service=date(2026, 7, 2)) for key in order_ids]
    statuses = [
        status("in time", "denied", at="2026-07-02 18:29:59"),
        status("late", "authorized", at="2026-07-02 18:30"),
        status("cancelled", "cancelled"),
    ]
    orders.append(order("today", date_of_service=date(2026, 7, 6)))
    expected_rows = [("A", "2026-07", 3, 1, 1, 6000)]
    assert (
        rows_of(history.late_decisions, order_log=orders, status_log=statuses)
        == expected_rows
    )


def test_rolling_window_misses_updates_ingested_after_last_refresh(rows_of):
    statuses = [
        status("a", "authorized", at="2026-06-07 05:30"),
        status("b", "authorized", at="2026-06-07 05:30:00.000001"),
    ]
    orders = [order(key, "2026-06-01 05:00") for key in "ab"] + [
        order("c", "2026-05-31 05:00")
    ]
    assert rows_of(
        dashboard.rolling_window_sensitivity, order_log=orders, status_log=statuses
    ) == [
        ("A", 7, 2, 1, 0.5),
        ("A", 14, 2, 0, 0.0),
        ("A", 30, 2, 0, 0.0),
    ]


def test_lookback_returns_case_keys_from_previous_30_days(rows_of):
    assert rows_of(steps.prior_case_keys, Run(last=golden.JULY_1), **golden.LOGS) == [
        ("A", "CTA Neck|p10|", date(2026, 6, 27)),
        ("A", "MRI|p2|", date(2026, 6, 1)),
    ]


def test_scheduled_alerts_use_tenant_settings_and_data_as_of_trigger_time(rows_of):
    morning = "2026-07-02 03:30"
    evening = "2026-07-02 16:30"
    # At the morning trigger it is still July 1 in Chicago, so July 15 is outside the 14-day window.
    appointment = {"date_of_service": date(2026, 7, 15), "assigned_to_name": "Pool"}
    tenant_overrides = {
        "time_zone": "America/Chicago",
        "nar_statuses": ["OK"],
        "unassigned_labels": ["pool"],
    }
    alerts = rows_of(
        workload.scheduled_alerts,
        tenant_settings=[
            {"org_id": "A", **tenant_overrides},
            {"org_id": "B", "time_zone": "Nowhere"},
        ],
        rate_rules=[{"org_id": "A", "rule_no": 1, "pattern": "MRI", "value_usd": 7}],
        order_log=[order("o", at=morning, **appointment)],
        comment_log=[make_comment("c", "o", "note", at=f"{evening}:00.000001")],
        status_log=[status("o", "ok", at="2026-07-03 03:30:00.000001")],
    )
    assert len(alerts) == 5 + 5 + 7
    assert [alert for alert in alerts if any(alert[3:])] == [
        ("A", "open", parse_utc(morning), 1, 1, 7),
        ("A", "open", parse_utc("2026-07-03 03:30"), 1, 1, 7),
        ("A", "uncovered", parse_utc("2026-07-03 03:30"), 1, 1, 7),
        ("A", "unworked", parse_utc(evening), 1, 1, 7),
    ]


@pytest.mark.parametrize("strays", [0, 10])
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_detects_single_sample_outage_in_each_log(
    spark, data_root, tmp_path, scale, strays
):
    on_time_rows = [
        status("x", "new", at=f"2026-05-12 {5 + 2 * n:02}:10") for n in range(strays)
    ]
    folders = str(data_root / scale), append_input_files(
        tmp_path, status_log=on_time_rows
    )
    sample_logs, extra_logs = (ChangeLogs.read(spark, folder) for folder in folders)
    outages = to_sorted_tuples(
        detect_outages(ChangeLogs(lambda log: sample_logs[log].union(extra_logs[log])))
    )
    assert len({log_name for log_name, *_ in outages}) == len(outages) == 4
    for _, start_time, end_time, *_ in outages:
        assert abs(start_time - parse_utc("2026-05-12 03:00")) <= timedelta(hours=4)
        assert abs(end_time - parse_utc("2026-05-13 09:00")) <= timedelta(hours=4)
