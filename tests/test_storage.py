from pathlib import Path
from random import Random
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, input_file_name, lit, struct

from casetally import ChangeLogs, Run, Settings, SourceTables
from casetally.jobs.landing import LandingStore, compact_logs
from casetally.jobs.sheet_import import import_sheets
from casetally.jobs.snapshots import SnapshotStore
from casetally.operators.versions import (
    VERSION_COLUMNS,
    get_live_records,
    get_latest_versions,
)
from casetally.queries.feed import order_snapshot
from casetally.queries.streams import stream_hourly_changes
from casetally.sources import scratch
from casetally.sources.csv_export import export_csv, read_csv_export
from casetally.sources.files import Location
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import STACKED_RECORD_KEY
from casetally.sources.tables import LOGS, SHEET_ROWS, STATUS_LOG, SchemaError
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    append_input_files,
    expected,
    make_df,
    status,
    to_sorted_tuples,
    parse_utc,
)

MIDSUMMER_TIMESTAMP = parse_utc("2026-06-22 05:30")


@pytest.fixture
def logs(spark, messy):
    return ChangeLogs.read(spark, messy)


def test_a_missing_or_mistyped_column_is_named(logs):
    unfit = logs.statuses.drop("change_type").withColumn("uuid", lit(1))
    message = "status_log: uuid is int, not string; change_type is missing"
    with pytest.raises(SchemaError, match=message):
        ChangeLogs.of(logs.orders, unfit, logs.demographics, logs.comments)


def test_feed_metadata_may_come_in_a_struct(logs):
    nested = logs.statuses.withColumn("feed", struct(*VERSION_COLUMNS)).drop(
        *VERSION_COLUMNS
    )
    assert_same_rows(STATUS_LOG.conform(nested), logs.statuses)


def test_times_stored_without_a_zone_are_read_as_utc(spark, tmp_path):
    # This clock time does not exist in the session's zone.
    rows = make_arrow_table(
        STATUS_LOG.columns, [status("o1", "new", at="2026-03-08 02:30")]
    )
    zoneless = rows["ingested_at"].cast("timestamp[us]")
    path = STATUS_LOG.path(str(tmp_path))
    pq.write_table(
        rows.drop_columns("ingested_at").append_column("ingested_at", zoneless), path
    )
    assert_same_rows(STATUS_LOG.read(spark, str(tmp_path)), rows)
    assert_same_rows(STATUS_LOG.conform(spark.read.parquet(path)), rows)


@pytest.mark.parametrize("file_format", ["orc", "json"])
def test_logs_can_be_read_from_other_formats(spark, logs, tmp_path, file_format):
    logs.statuses.write.save(STATUS_LOG.path(str(tmp_path), file_format), file_format)
    read = ChangeLogs.read(spark, str(tmp_path), SourceTables(format=file_format))
    assert_same_rows(read.statuses, logs.statuses)


def test_logs_can_be_read_from_a_catalog(spark, logs):
    logs.statuses.createOrReplaceGlobalTempView("states")
    source = SourceTables(status_log="states", format="catalog")
    assert_same_rows(
        ChangeLogs.read(spark, "global_temp", source).statuses, logs.statuses
    )


@pytest.mark.parametrize("report", [order_snapshot, stream_hourly_changes])
def test_reports_and_streams_read_nested_metadata_or_refuse(
    spark, logs, messy, tmp_path, report
):
    source = SourceTables("orders", "statuses", "charts", "comments")

    def on_nested(name: str, *fields: str):
        for log in LOGS:
            nested = (
                logs[log].withColumn("feed", struct(*fields)).drop(*VERSION_COLUMNS)
            )
            nested.write.parquet(source.path(log, str(tmp_path / name)))
        return report(spark, str(tmp_path / name), Run(Settings(source=source)))

    assert_same_rows(
        on_nested("whole", *VERSION_COLUMNS), expected(messy, report.__name__)
    )
    with pytest.raises(SchemaError, match="order_log: change_type is missing"):
        on_nested("lacking", *VERSION_COLUMNS[:-1])


def test_overlapping_deliveries_land_every_distinct_row_once(spark, logs, tmp_path):
    store = LandingStore(spark, str(tmp_path))
    store.land(logs.arrived_by(MIDSUMMER_TIMESTAMP))
    store.land(logs)
    store.land(logs)
    assert_same_rows(store.logs().stacked(), logs.stacked().distinct())

    set_aside = spark.read.parquet(f"{STATUS_LOG.path(store.folder)}/tenant=quarantine")
    assert_same_rows(set_aside, logs.statuses.where("org_id IS NULL").distinct())


def test_compaction_keeps_every_later_state_and_is_stable(spark, logs, tmp_path):
    def compact(source: ChangeLogs, name: str) -> ChangeLogs:
        compact_logs(spark, source, str(tmp_path / name), MIDSUMMER_TIMESTAMP)
        return ChangeLogs.read(spark, str(tmp_path / name))

    once = compact(logs, "once")
    for instant in (MIDSUMMER_TIMESTAMP, parse_utc("2026-07-03 00:00")):
        states = (each.arrived_by(instant).stacked() for each in (once, logs))
        assert_same_rows(
            *(get_live_records(rows, STACKED_RECORD_KEY) for rows in states)
        )
    assert_same_rows(compact(once, "twice").stacked(), once.stacked())


def test_snapshots_hold_whole_newest_versions_and_ignore_a_repeated_load(
    spark, logs, tmp_path
):
    SnapshotStore(spark, str(tmp_path)).merge(
        logs.where(col("ingested_at") > MIDSUMMER_TIMESTAMP)
    )
    store = SnapshotStore(spark, str(tmp_path))
    store.merge(logs.arrived_by(MIDSUMMER_TIMESTAMP))
    merged = store.logs().stacked()
    newest = get_latest_versions(logs.stacked(), STACKED_RECORD_KEY)
    assert_same_rows(merged.drop("writes", "created_month"), newest)

    store.merge(logs)
    assert_same_rows(store.logs().stacked(), merged)


def test_a_keyed_table_behaves_like_a_dictionary_through_replays_and_merges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("casetally.sources.keyed_table.MERGE_FACTOR", 2)
    table = KeyedTable(Location(spark, str(tmp_path)), {"k": "int", "v": "int"}, ["k"])
    random, model = Random(4), {}
    for batch_id in range(7):
        before = dict(model)
        keys = random.sample([None, *range(6)], 4)
        rows = [(key, batch_id, random.random() < 0.3) for key in keys]
        model = {key: value for key, value in model.items() if key not in keys}
        model |= {key: value for key, value, removed in rows if not removed}
        for _ in range(2 if batch_id in (3, 4) else 1):
            table.write(
                batch_id,
                make_df(spark, f"k int, v int, {TOMBSTONE_COLUMN} boolean", rows),
            )
        assert sorted(to_sorted_tuples(table.read()), key=str) == sorted(
            model.items(), key=str
        )

    all_keys = make_df(spark, "k int", [(key,) for key in range(6)])
    before.pop(None, None)
    assert dict(to_sorted_tuples(table.lookup(all_keys, batch_id))) == before

    with pytest.raises(ValueError, match="past batch 0"):
        table.write(0, all_keys)

    in_use = {Path(file).parents[1].name for file in table.read().inputFiles()}
    assert len(in_use) == 3
    assert not in_use & {Path(folder).name for folder in table.superseded_folders()}


def test_looking_up_one_key_opens_a_small_share_of_the_files(spark, tmp_path):
    table = KeyedTable(Location(spark, str(tmp_path)), {"id": "bigint"}, ["id"])
    table.write(0, spark.range(10_000))
    (own,) = table.read().where("id = 7").select(input_file_name()).first()
    others = [
        file for file in tmp_path.rglob("*.parquet") if not own.endswith(str(file))
    ]
    assert len(others) >= 15
    for file in others:
        # Deliberately corrupted, so that opening it would fail the lookup.
        file.write_bytes(b"not Parquet")
    assert to_sorted_tuples(table.lookup(spark.range(7, 8), batch_id=1)) == [(7,)]


def test_a_keyed_table_removes_only_superseded_folders_of_its_own_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("casetally.sources.keyed_table.MERGE_FACTOR", 2)
    for batch_ids in ([0], [1, 2, 3]):
        table = KeyedTable(Location(spark, str(tmp_path)), {"k": "int"}, ["k"])
        for batch_id in batch_ids:
            table.write(batch_id, make_df(spark, "k int", [(batch_id,)]))
    spans = sorted(folder.name.split("-")[1:3] for folder in tmp_path.iterdir())
    assert list(map("".join, spans)) == ["00", "01", "03", "22", "33"]
    assert to_sorted_tuples(table.read()) == [(0,), (1,), (2,), (3,)]


def test_a_batch_that_was_never_committed_is_invisible(spark, tmp_path, monkeypatch):
    table = KeyedTable(Location(spark, str(tmp_path)), {"k": "int"}, ["k"])
    with monkeypatch.context() as patch:
        patch.setattr(Location, "touch", lambda _: None)
        table.write(0, make_df(spark, "k int", [(1,)]))
    assert table.read().isEmpty()
    assert table.next_batch_id() == 0


def make_sheet_rows(*rows):
    return [dict(zip(SHEET_ROWS.columns, ("A", *row), strict=True)) for row in rows]


def test_sheet_rows_that_are_not_imported_come_back_with_a_reason(
    spark, tmp_path, table
):
    rows = make_sheet_rows(
        ("2026-07_summary", 1, ["2026-07-01", "1"]),
        ("2026-07_summary", 2, ["46204", "2"]),
        ("2026-07_summary", 3, ["7/1/2026", "3"]),
        ("2026-07_summary", 4, ["2026-06-30", "4"]),
        ("2026-07_summary", 5, []),
    )
    set_aside = import_sheets(
        SHEET_ROWS.read(spark, append_input_files(tmp_path, sheet_rows=rows)), table
    )
    assert to_sorted_tuples(table.read(), "cases_added") == [(2,)]
    assert to_sorted_tuples(set_aside, "row_no", "reason") == [
        (1, "header"),
        (3, "repeated_date"),
        (4, "wrong_tab"),
        (5, "no_date"),
    ]


def test_exporting_again_replaces_the_files_and_keeps_odd_mrn_lists(
    spark, tmp_path, table
):
    # These MRN lists are made up to upset a CSV writer.
    lists = [
        ' a, "b" ',
        '""',
        '"',
        "x\r\ny\rz\n",
        "back\\",
        '\\"',
        "#1",
        "",
        "é" * 30_000,
    ]
    rows = make_sheet_rows(
        *(
            ("2026-07_summary", 20 - day, [f"2026-07-0{day}", "", "", "", mrns])
            for day, mrns in enumerate(lists, start=1)
        )
    )
    import_sheets(
        SHEET_ROWS.read(spark, append_input_files(tmp_path, sheet_rows=rows)), table
    )
    for _ in range(2):
        export_csv(table.read(), str(tmp_path / "export"))
    records = read_csv_export(spark, str(tmp_path / "export"))
    wanted = list(enumerate(["Non-Allotted MRNs", *lists], start=1))
    assert to_sorted_tuples(records, "row_no", "non_allotted_mrns") == wanted


def test_scratch_space_lies_in_the_configured_shared_folder(spark):
    assert scratch.scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_root(SimpleNamespace(conf={}, sparkContext=context))


def test_a_lookup_table_is_broadcast_only_if_it_is_small(spark, monkeypatch):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_ROWS", 10)
    for size, hinted in [(10, True), (11, False)]:
        plan = (
            scratch.broadcast_if_small(spark.range(size))
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )
        assert ("strategy=broadcast" in plan) == hinted
