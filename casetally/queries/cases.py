"""Reports on the cases behind the dashboard counts, repeat submissions and patients."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.functions.dates import format_month
from casetally.plans import patients, repeats
from casetally.plans.cases import build_cases, current_orders, with_status
from casetally.run import Run
from casetally.sources.scratch import scratch_path
from casetally.sources.tables import overwrite_month_partitions


def case_rows(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return every case with its MRN, case key, report date, status and assignment flag."""
    logs = run.logs(spark, data_dir)
    return build_cases(
        with_status(current_orders(logs, run.settings), logs), logs
    ).select(
        "org_id",
        "order_id",
        "demographics_id",
        "report_date",
        "mrn",
        "case_key",
        "status",
        "allotted",
    )


def unique_case_flag(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Flag every dated case as unique or as a repeat within the lookback window."""
    return repeats.flag_unique_cases(run.logs(spark, data_dir), run.settings)


def repeat_case_chains(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find chains of repeat submissions of the same case."""
    return repeats.find_repeat_chains(run.logs(spark, data_dir), run.settings)


def same_day_duplicates(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find same-day duplicate cases, which the unique count does not deduplicate."""
    return repeats.same_day_duplicates(run.logs(spark, data_dir), run.settings)


def lookback_sensitivity(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    lookbacks: Sequence[int] = (0, 7, 14, 30, 60, 90),
) -> DataFrame:
    """Report how each tenant's unique case count varies with the lookback length."""
    return repeats.compute_lookback_sensitivity(
        run.logs(spark, data_dir), lookbacks, run.settings
    )


def demographics_fanout(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find orders counted more than once because they join to several demographics records."""
    return repeats.find_fanout_orders(run.logs(spark, data_dir), run.settings)


def patient_identity_clusters(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Cluster the MRNs that orders and demographics records link to the same patient."""
    return patients.build_identity_clusters(run.logs(spark, data_dir))


def approx_distinct_patients(
    spark: SparkSession, data_dir: str, run: Run = Run(), path: str | None = None
) -> DataFrame:
    """Store a sketch of each tenant's daily MRNs, and estimate monthly and total patients."""
    sketches = patients.build_daily_sketches(run.logs(spark, data_dir), run.settings)
    sketches_with_month = sketches.withColumn("month", format_month("report_date"))
    stored_sketches = overwrite_month_partitions(
        sketches_with_month, path or scratch_path(spark, "sketches")
    )
    return patients.estimate_distinct_patients(stored_sketches)


def approx_frequent_mrns(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find MRNs on at least 1% of a tenant's orders, which distort its repeat counts."""
    return patients.find_frequent_mrns(run.logs(spark, data_dir))
