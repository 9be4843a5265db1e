"""Streaming job that incrementally updates the summary table from the four change logs."""

from contextlib import nullcontext
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    explode,
    expr,
    lit,
    struct,
    when,
)

from casetally.functions.dates import is_weekend
from casetally.operators.versions import filter_newer_than_stored, get_latest_versions
from casetally.plans.cases import DAY_KEY, ORDER, get_cohort_orders
from casetally.plans.figures import (
    USD_COLUMNS,
    OUTCOME_COUNT_FLAGS,
    build_dashboard_rows,
    aggregate_daily_metrics,
    compute_case_metrics,
    with_lookback_days,
)
from casetally.plans.impact import expand_to_dependent_days
from casetally.session import use_small_partitions
from casetally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from casetally.sources.logs import STACKED_RECORD_KEY, ChangeLogs
from casetally.sources.scratch import cached
from casetally.sources.summary_table import SummaryTable
from casetally.sources.tables import LOGS
from casetally.streaming.job import StreamJob

_RECORD_COLUMNS = dict.fromkeys(STACKED_RECORD_KEY, "string") | {
    name: dtype
    for log in LOGS
    for name, dtype in log.columns.items()
    if name not in ("id", "comment_text", "ingested_at")
}
# Versions are compared on the copy indexed by record ID, so only that copy stores these.
_VERSION_COLUMNS = ("source_timestamp", "change_sequence_number", "uuid")
# Cases are built from the copy indexed by order ID, so the other copy leaves these null.
_CHILD_VALUE_COLUMNS = ("patient_id", "comment_type")
_LOOKUP_KEY = ["filed_under", "org_id"]
_CASE_ID_COLUMNS = dict.fromkeys([*ORDER, "demographics_id"], "string") | {
    "report_date": "date"
}
_CASE_VALUE_COLUMNS = (
    dict.fromkeys(["case_key", "open_mrn"], "string")
    | dict.fromkeys(["allotted", *OUTCOME_COUNT_FLAGS.values()], "boolean")
    | dict.fromkeys(USD_COLUMNS, "bigint")
)


class DashboardStream(StreamJob):
    """Recomputes the days affected by each batch of changes, regardless of their age.

    Changes propagate through three tables, and only the affected rows are recomputed:

    1. ``records``: the latest version of every record in the four logs.
    2. ``cases``: rebuilt for the orders that a changed record references or previously referenced.
    3. ``summary``: recomputed for those cases' old and new report dates, and for the days whose
       lookback window includes them.

    Steps 2 and 3 reuse the batch sync plans, so the metrics match by construction.
    """

    @cached_property
    def records(self) -> KeyedTable:
        """The latest records, indexed in ``filed_under`` for lookup by record ID or order ID."""
        key = [*STACKED_RECORD_KEY, "filed_under"]
        columns = _RECORD_COLUMNS | {"filed_under": "string"}
        mirrored_columns = dict.fromkeys(["record_id", "order_id"], "filed_under")
        return KeyedTable(
            self.location / "records",
            columns,
            key,
            _LOOKUP_KEY,
            echoes=mirrored_columns,
        )

    @cached_property
    def cases(self) -> KeyedTable:
        """Per-case metrics. ``cases_moved`` flags writes that can affect other cases' uniqueness."""
        tenant_month_key = ["org_id", "trunc(report_date, 'month')"]
        columns = _CASE_ID_COLUMNS | _CASE_VALUE_COLUMNS | {"cases_moved": "boolean"}
        return self.table("cases", _CASE_ID_COLUMNS, tenant_month_key, **columns)

    @cached_property
    def summary(self) -> SummaryTable:
        return SummaryTable(self.spark, (self.location / "summary").path)

    def changes(self, logs: ChangeLogs) -> DataFrame:
        return logs.stacked().select(*_RECORD_COLUMNS)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        with use_small_partitions(self.spark):
            self._merge_records(batch, batch_id)
            self._rebuild_cases(batch_id)
        self.summary.upsert(self._restated_days(batch_id), only_changed=True)

    def read(self) -> DataFrame:
        """Read the daily summary.

        With ``require_cases``, days that no longer have cases are excluded but stay in ``summary``.
        """
        if not self.settings.require_cases:
            return self.summary.read()
        return self.summary.read().join(
            self.cases.read().select(DAY_KEY).distinct(), DAY_KEY, "left_semi"
        )

    def _merge_records(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert changed records, deleting the copy under the previous order if a record moved."""
        current_ids = "array_compact(array(record_id, order_id))"
        affected_ids = (
            f"array_union({current_ids}, array_compact(array(previous.order_id)))"
        )
        is_record_copy = col("filed_under") == col("record_id")
        is_case_input = expr("order_id IS NULL OR filed_under = order_id")
        incoming = get_latest_versions(batch, STACKED_RECORD_KEY)
        lookup_keys = batch.selectExpr("record_id AS filed_under", "org_id")
        stored = self.records.candidates(lookup_keys, batch_id).where(is_record_copy)
        updates = (
            filter_newer_than_stored(incoming, stored, STACKED_RECORD_KEY, "order_id")
            .withColumn("filed_under", explode(expr(affected_ids)))
            .withColumn(
                TOMBSTONE_COLUMN,
                expr(f"NOT array_contains({current_ids}, filed_under)"),
            )
            .withColumns(
                {name: when(is_record_copy, col(name)) for name in _VERSION_COLUMNS}
            )
            .withColumns(
                {name: when(is_case_input, col(name)) for name in _CHILD_VALUE_COLUMNS}
            )
        )
        self.records.write(batch_id, updates, rebalance=False)

    def _rebuild_cases(self, batch_id: int) -> None:
        """Recompute the affected orders' cases from all their records and write the differences."""
        is_order_copy = col("filed_under") == col("order_id")
        updates = self.records.written(batch_id)
        # Candidates may include unaffected orders. Their records are complete, so they yield no diff.
        stored = self.records.candidates(updates, batch_id).where(is_order_copy)
        with cached(stored) if batch_id else nullcontext():
            unchanged = stored.join(updates, list(STACKED_RECORD_KEY), "left_anti")
            records = unchanged.unionByName(
                updates.where(is_order_copy).select(stored.columns)
            )
            logs = ChangeLogs.unstack(records, is_snapshot=True)
            current_orders = get_cohort_orders(logs, self.settings).withColumn(
                "reported", lit(True)
            )
            previous_orders = get_cohort_orders(
                ChangeLogs.unstack(stored, is_snapshot=True), self.settings
            )
            old_cases = self.cases.lookup(
                previous_orders.select(*ORDER, "report_date"), batch_id
            )
            new_cases = compute_case_metrics(current_orders, logs, self.settings)
            self.cases.write(
                batch_id, _diff_cases(old_cases, new_cases), rebalance=False
            )

    def _restated_days(self, batch_id: int) -> DataFrame:
        """Build summary rows for days with changed cases and days whose lookback includes them."""
        changed_cases = self.cases.written(batch_id)
        required_days = with_lookback_days(
            expand_to_dependent_days(changed_cases, self.settings), self.settings
        )
        cases = self.cases.lookup(required_days.select(DAY_KEY), batch_id + 1).join(
            required_days, DAY_KEY
        )
        weekday_deletes = changed_cases.where(
            col(TOMBSTONE_COLUMN) & ~is_weekend("report_date")
        )
        metrics = aggregate_daily_metrics(
            cases,
            self.settings,
            None if self.settings.require_cases else weekday_deletes,
        )
        return build_dashboard_rows(metrics, current_timestamp(), self.settings)


def _diff_cases(old_cases: DataFrame, new_cases: DataFrame) -> DataFrame:
    """Return the upserts and tombstones that turn ``old_cases`` into ``new_cases``."""

    def pack_structs(cases: DataFrame, alias: str) -> DataFrame:
        return cases.select(
            struct(*_CASE_ID_COLUMNS).alias("id"),
            struct(*_CASE_VALUE_COLUMNS).alias(alias),
        )

    return (
        pack_structs(old_cases, "old")
        .join(pack_structs(new_cases, "new"), "id", "full")
        .where("NOT old <=> new")
        .selectExpr(
            "id.*",
            "new.*",
            "old IS NULL OR new IS NULL OR NOT old.case_key <=> new.case_key AS cases_moved",
            f"new IS NULL AS {TOMBSTONE_COLUMN}",
        )
    )
