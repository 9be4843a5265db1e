"""Individual steps of the dashboard pipeline, in the order a sync runs them.

Use these queries to inspect intermediate results when debugging a metric. Each one calls the same
code as the sync.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from casetally.functions import dates
from casetally.functions.text import label
from casetally.operators.versions import (
    VERSION_COLUMNS,
    get_live_records,
    get_latest_versions,
)
from casetally.plans import cases, commands, figures, intake, repeats
from casetally.plans.cases import DAY_KEY
from casetally.queries._shared import (
    import_summary_table,
    create_summary_table,
    compute_backfill_rows,
)
from casetally.run import Run
from casetally.sources.logs import STACKED_RECORD_KEY
from casetally.sources.tables import FEED_COLUMNS, SYNC_REQUESTS

_RECORD_KEY = ("log_name", "org_id", "record_id")
_ORDER_KEY = ("org_id", "order_id")


def change_log_scan(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Validate the schemas of the four logs and return every row with its feed metadata."""
    return run.logs(spark, data_dir).stacked().select(*_RECORD_KEY, *FEED_COLUMNS)


def tenant_filter(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Count rows per log for each selected tenant (all tenants by default)."""
    log_rows = run.logs(spark, data_dir).for_tenants().stacked()
    return log_rows.groupBy("log_name", "org_id").agg(count("*").alias("log_rows"))


def cdc_latest_version(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the latest version of each record, including tombstones."""
    log_rows = run.logs(spark, data_dir).stacked()
    return get_latest_versions(log_rows, STACKED_RECORD_KEY).select(
        *_RECORD_KEY, *VERSION_COLUMNS
    )


def tombstone_filter(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the records whose latest version is not a tombstone."""
    log_rows = run.logs(spark, data_dir).stacked()
    return get_live_records(log_rows, STACKED_RECORD_KEY).select(*_RECORD_KEY, "uuid")


def local_date(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the local creation date of each live order."""
    orders = cases.current_orders(run.logs(spark, data_dir), run.settings)
    return orders.select(*_ORDER_KEY, "created_at", "report_date")


def lookback_filter(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the orders in the reporting period (flagged ``reported``) and its lookback window."""
    orders = cases.get_cohort_orders(run.logs(spark, data_dir), run.settings)
    filtered_orders = figures.filter_to_range_with_lookback(
        orders, *run.span, run.settings
    )
    return filtered_orders.select(*_ORDER_KEY, "report_date", "reported")


def cohort_day_filter(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the cohort orders in the reporting period."""
    return lookback_filter(spark, data_dir, run).where("reported").drop("reported")


def normalize_label(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return each distinct raw status value with its row count and normalized label."""
    statuses = run.logs(spark, data_dir).statuses
    raw_status_counts = statuses.groupBy("master_auth_status").agg(
        count("*").alias("log_rows")
    )
    return raw_status_counts.withColumn("status", label("master_auth_status"))


def allotment_flag(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return each live order's assignee label and whether the order counts as assigned."""
    orders = cases.current_orders(run.logs(spark, data_dir), run.settings)
    return orders.select(*_ORDER_KEY, "assignee", "allotted")


def order_status_join(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Join each live order to its current status label."""
    logs = run.logs(spark, data_dir)
    orders = cases.current_orders(logs, run.settings)
    return cases.with_status(orders, logs).select(*_ORDER_KEY, "status")


def status_flags(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Flag which of the four status lists contains each live order's status."""
    return cases.with_status_flags(
        order_status_join(spark, data_dir, run), run.settings
    )


def _load_order_outcomes(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    logs = run.logs(spark, data_dir)
    return cases.with_outcome(
        cases.get_cohort_orders(logs, run.settings), logs, run.settings
    )


def denial_comment_orders(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the cohort orders that have live denial comments."""
    orders_with_comments = _load_order_outcomes(spark, data_dir, run).where(
        "denial_comments > 0"
    )
    return orders_with_comments.select(*_ORDER_KEY, "denial_comments")


def resolved_outcomes(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return each resolved order's outcome with its underlying status and denial comment count."""
    resolved = _load_order_outcomes(spark, data_dir, run).where("outcome IS NOT NULL")
    return resolved.select(*_ORDER_KEY, "status", "denial_comments", "outcome")


def _load_cases(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    logs = run.logs(spark, data_dir)
    return cases.build_cases(cases.get_cohort_orders(logs, run.settings), logs)


def order_demographics_join(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return each case's order MRN, chart MRN and resolved MRN."""
    columns = ("demographics_id", "patient_id", "chart_mrn", "mrn")
    return _load_cases(spark, data_dir, run).select(*_ORDER_KEY, *columns)


def case_key(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the deduplication key of each case."""
    return _load_cases(spark, data_dir, run).select(
        *_ORDER_KEY, "demographics_id", "case_key"
    )


def prior_case_keys(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the distinct case keys in the end date's lookback window, and when each was seen."""
    _, end_date = run.days
    return repeats.get_lookback_keys(run.logs(spark, data_dir), end_date, run.settings)


def _compute_daily_metrics(
    spark: SparkSession, data_dir: str, run: Run, *columns: str
) -> DataFrame:
    logs = run.logs(spark, data_dir)
    return figures.compute_metrics_for_range(logs, *run.span, run.settings).select(
        *DAY_KEY, *columns
    )


def intake_counts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Count total, unique and allotted cases for each day with cases."""
    return _compute_daily_metrics(
        spark, data_dir, run, "cases_added", "unique_cases_added", "allotted_cases"
    )


def allotted_pct(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute the daily percentage of allotted cases, with the underlying counts."""
    return _compute_daily_metrics(
        spark, data_dir, run, "allotted_cases", "cases_added", "allotted_cases_pct"
    )


def non_allotted_list(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """List the MRNs of each day's unassigned cases, formatted for the dashboard cell."""
    return _compute_daily_metrics(spark, data_dir, run, "non_allotted_mrns")


def outcome_counts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Count authorized, exempt, pending and denied cases per day."""
    return _compute_daily_metrics(spark, data_dir, run, *figures.OUTCOME_COUNT_FLAGS)


def first_pass_rate(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Compute the daily first-pass approval rate, with the underlying counts."""
    columns = ("authorized_count", "denial_count", "first_pass_approval_rate_pct")
    return _compute_daily_metrics(spark, data_dir, run, *columns)


def summary_spine_join(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Count orders for every tenant and calendar day, filling empty days with 0."""
    daily_intake = intake.compute_daily_intake(
        run.logs(spark, data_dir), *run.days, run.settings
    )
    return daily_intake.select(*DAY_KEY, "orders")


def summary_defaults(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Build summary table rows with the publish filters disabled, so empty days appear as zeros."""
    unfiltered_settings = replace(
        run.settings, skip_weekends=False, require_cases=False
    )
    logs = run.logs(spark, data_dir)
    metrics = figures.compute_metrics_for_range(logs, *run.span, unfiltered_settings)
    return figures.build_dashboard_rows(metrics, lit(run.now), unfiltered_settings)


def _get_cohort_days(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    return (
        cases.get_cohort_orders(run.logs(spark, data_dir), run.settings)
        .select(DAY_KEY)
        .distinct()
    )


def weekend_flag(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Flag which of each tenant's cohort dates fall on a weekend."""
    days = _get_cohort_days(spark, data_dir, run)
    return days.withColumn("is_weekend", dates.is_weekend("report_date"))


def month_label(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Label each tenant's cohort dates with their monthly tab name."""
    tab_name = dates.month_label("report_date", run.settings.column("tab_suffix"))
    return _get_cohort_days(spark, data_dir, run).withColumn("month_label", tab_name)


def prior_weekday(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return each cohort date's prior weekday, the default report date for a sync run that day."""
    days = _get_cohort_days(spark, data_dir, run)
    return days.withColumn("prior_weekday", dates.prior_weekday("report_date"))


def _count_orders_per_requested_day(
    spark: SparkSession, data_dir: str, run: Run, mode: str
) -> DataFrame:
    request_dates = commands.explode_request_dates(
        run.table(SYNC_REQUESTS, spark, data_dir), run.settings
    )
    orders = cases.get_cohort_orders(run.logs(spark, data_dir), run.settings)
    return (
        request_dates.where((col("mode") == mode) & (col("state") == "ok"))
        .join(orders.groupBy(DAY_KEY).agg(count("*").alias("orders")), DAY_KEY, "left")
        .select("request_id", *DAY_KEY, coalesce("orders", lit(0)).alias("orders"))
    )


def weekday_calendar(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List the weekdays of each backfill request, with the number of orders to reprocess."""
    return _count_orders_per_requested_day(spark, data_dir, run, "backfill")


def rolling_calendar(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """List the weekdays of each rolling request, with the number of orders to reprocess."""
    return _count_orders_per_requested_day(spark, data_dir, run, "rolling")


def monthly_partition_sink(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Write the reporting period to a new table and return row and case counts per month."""
    table = create_summary_table(spark)
    table.upsert(compute_backfill_rows(spark, data_dir, run))
    aggs = [count("*").alias("stored_rows"), F.sum("cases_added").alias("cases_added")]
    return table.read().groupBy("month_label").agg(*aggs)


def summary_upsert(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Upsert the full reporting period into the imported summary table and return the result."""
    table = import_summary_table(spark, data_dir, run)
    table.upsert(compute_backfill_rows(spark, data_dir, run))
    return table.read()
