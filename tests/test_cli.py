import csv

import pytest

from casetally.cli import main
from casetally.jobs.alerts import AlertOutbox
from casetally.sources.summary_table import SummaryTable
from casetally.streaming.orders import StatusCounts
from tests import golden
from tests.support import (
    assert_same_rows,
    append_input_files,
    expected,
    to_sorted_tuples,
    parse_utc,
)


@pytest.fixture
def data(tmp_path):
    settings = [{"org_id": "A", "time_zone": "Nowhere"}, {"org_id": "B"}]
    return append_input_files(
        tmp_path / "data", **golden.LOGS, tenant_settings=settings
    )


@pytest.fixture
def run(data, table):
    return lambda *args: main(
        [*map(str, args), "--data", data, "--table", table.location.path]
    )


def test_backfill_with_settings_file_exports_to_csv(run, table, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        'tab_suffix = "daily"\n'
        'authorized_statuses = ["Rejected"]\n'
        'rate_card = [{ modality = "mri", pattern = "^mri$", value_usd = 7 }]\n'
    )
    options = [
        "--settings",
        settings_path,
        "--tenant",
        "B",
        "--now",
        "2026-07-06T11:00+05:30",
    ]
    run("sync", "backfill", "2026-06-01", "2026-07-03", *options)
    main(
        ["export", "--table", table.location.path, "--output", str(tmp_path / "export")]
    )

    (csv_path,) = (tmp_path / "export").glob("*/*/*.csv")
    assert csv_path.parts[-3:-1] == ("org_id=B", "month_label=2026-07_daily")
    header, row = csv.reader(csv_path.read_text().splitlines())
    assert header[0] == "Report Date"
    assert (
        ",".join(row)
        == "2026-07-01,1,1,100.0,,1,0,0,1,50.0,0,7,2026-07-06T05:30:00.000Z"
    )


def test_scheduled_sync_uses_previous_day_run_before_sync_time(run, table):
    run("scheduled", "--now", "2026-07-03T05:29")
    assert set(to_sorted_tuples(table.read(), "last_updated")) == {
        (parse_utc("2026-07-02 05:30"),)
    }


def test_configured_sync_reports_skipped_tenants(run, table, capsys):
    run("configured", "--now", "2026-07-03T05:30")
    assert to_sorted_tuples(table.read(), "org_id") == [("B",)]
    assert "not synced: A (bad_time_zone)" in capsys.readouterr().out


def test_malformed_command_fails_before_writing(run, table, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("sync", "2026-02-30")
    assert exc_info.value.code == 2
    assert "a real date written YYYY-MM-DD" in capsys.readouterr().err
    assert not table.location.exists()


def test_export_fails_for_missing_table(table, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "export",
                "--table",
                table.location.path,
                "--output",
                str(tmp_path / "export"),
            ]
        )
    assert "no summary table" in capsys.readouterr().err


def test_report_is_unchanged_after_landing_and_compaction(spark, data, tmp_path):
    landing_dir, compacted_dir, report_dir = (
        str(tmp_path / name) for name in ("landed", "compacted", "report")
    )
    main(["land", "--data", data, "--output", landing_dir])
    main(["compact", "2026-07-02", "--data", landing_dir, "--output", compacted_dir])
    main(["report", "case_rows", "--data", compacted_dir, "--output", report_dir])
    assert_same_rows(spark.read.parquet(report_dir), expected(data, "case_rows"))


def test_stream_reads_from_landing_store(spark, data, tmp_path):
    landing_dir = str(tmp_path / "landed")
    job_dir = str(tmp_path / "job")
    main(["land", "--data", data, "--output", landing_dir])
    main(["stream", "status-counts", "--data", landing_dir, "--output", job_dir])
    assert_same_rows(
        StatusCounts(spark, job_dir).read(), expected(data, "stream_status_counts")
    )


def test_sync_runs_on_merged_snapshots(data, table, tmp_path):
    state_dir = str(tmp_path / "state")
    main(["merge", "--data", data, "--output", state_dir])
    main(
        [
            "sync",
            "2026-07-01",
            "--snapshots",
            "--data",
            state_dir,
            "--table",
            table.location.path,
        ]
    )
    assert to_sorted_tuples(table.read(), "org_id", "unique_cases_added") == [
        ("A", 7),
        ("B", 1),
    ]


def test_sync_prints_summary_and_rejects_unknown_tenant(run, capsys):
    run("sync", "2026-07-02")
    assert capsys.readouterr().out.splitlines() == [
        "added: 1 tenant-days from 2026-07-02 to 2026-07-02, worth $0",
        "no_cases: 1 tenant-days from 2026-07-02 to 2026-07-02",
    ]
    with pytest.raises(SystemExit):
        run("sync", "--tenant", "a")
    assert "tenant 'a' has no orders" in capsys.readouterr().err


def test_report_respects_settings_run_time_and_tenant_filter(spark, data, tmp_path):
    (tmp_path / "data" / "requests.parquet").symlink_to(
        tmp_path / "data" / "order_log.parquet"
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('denied_statuses = []\n[source]\norder_log = "requests"\n')
    options = [
        "--settings",
        str(settings_path),
        "--now",
        "2026-09-01T12:00",
        "--tenant",
        "B",
    ]
    output_dir = str(tmp_path / "out")
    main(
        [
            "report",
            "open_orders_alert",
            "--data",
            data,
            "--output",
            output_dir,
            *options,
        ]
    )
    alert_df = spark.read.parquet(output_dir)
    assert to_sorted_tuples(alert_df, "org_id", "age_band", "open_orders") == [
        ("B", "31+", 1)
    ]


def test_dashboard_step_report_respects_date_range(spark, data, tmp_path):
    date_options = ["--first", "2026-06-27", "--last", "2026-06-30"]
    main(
        [
            "report",
            "intake_counts",
            "--data",
            data,
            "--output",
            str(tmp_path / "out"),
            *date_options,
        ]
    )
    counts_df = spark.read.parquet(str(tmp_path / "out"))
    assert [
        report_date.day for (report_date,) in to_sorted_tuples(counts_df, "report_date")
    ] == [27, 30]


def test_repeated_polling_stores_each_alert_once(spark, data, tmp_path):
    outbox_dir = str(tmp_path / "outbox")
    for now in ("2026-07-02T09:00+05:30", "2026-07-02T22:00+05:30"):
        main(
            [
                "alerts",
                "--data",
                data,
                "--output",
                outbox_dir,
                "--first",
                "2026-07-02",
                "--now",
                now,
            ]
        )
    assert to_sorted_tuples(
        AlertOutbox(spark, outbox_dir).read(), "org_id", "alert", "fired_at"
    ) == [
        ("B", "open", parse_utc("2026-07-02 03:30")),
        ("B", "uncovered", parse_utc("2026-07-02 03:30")),
        ("B", "unworked", parse_utc("2026-07-02 16:30")),
    ]


def test_onboarding_backfills_from_start_date(spark, data, tmp_path):
    job_dir = str(tmp_path / "job")
    main(
        [
            "onboard",
            "2026-06-30",
            "--data",
            data,
            "--output",
            job_dir,
            "--now",
            "2026-07-01T06:30",
        ]
    )
    summary_df = (
        SummaryTable(spark, f"{job_dir}/summary")
        .read()
        .drop("last_updated", "month_label")
    )
    assert to_sorted_tuples(summary_df) == golden.EXPECTED_SUMMARY[1:]
