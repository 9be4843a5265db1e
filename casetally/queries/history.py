"""Order history reports: status intervals, transitions, field changes and first decisions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casetally.plans import decisions, history
from casetally.run import Run
from casetally.sources.scratch import scratch_path
from casetally.sources.tables import store, overwrite_month_partitions


def status_history(
    spark: SparkSession, data_dir: str, run: Run = Run(), path: str | None = None
) -> DataFrame:
    """Write the status history table, with one validity interval per period spent in a status."""
    intervals = history.build_status_intervals(run.logs(spark, data_dir)).drop(
        "next_status"
    )
    return store(intervals, path or scratch_path(spark, "status_history"))


def status_transitions(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Summarize status transitions per tenant, with the time spent in the previous status."""
    return history.status_transitions(run.logs(spark, data_dir))


def open_status_outlook(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Estimate the probability of eventual approval, denial or cancellation per open status."""
    return history.estimate_outcome_probabilities(
        run.logs(spark, data_dir), run.settings
    )


def daily_pending_backlog(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute the end-of-day backlog of pending orders, with daily inflow and outflow."""
    return history.compute_pending_backlog(
        run.logs(spark, data_dir), *run.finished_days, run.settings
    )


def order_field_changes(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return the audit trail of reassignments, rescheduling and corrections."""
    return history.get_field_changes(run.logs(spark, data_dir), run.settings)


def turnaround_tab(
    spark: SparkSession, data_dir: str, run: Run = Run(), path: str | None = None
) -> DataFrame:
    """Write the tab of hours and business days to first decision, partitioned by month."""
    turnaround = decisions.compute_monthly_turnaround(
        run.logs(spark, data_dir), run.settings
    )
    return overwrite_month_partitions(
        turnaround, path or scratch_path(spark, "turnaround")
    )


def approx_turnaround_quantiles(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Estimate turnaround percentiles per modality as a cross-tenant benchmark."""
    return decisions.estimate_turnaround_quantiles(
        run.logs(spark, data_dir), percentiles, run.settings
    )


def cohort_maturation(
    spark: SparkSession,
    data_dir: str,
    run: Run = Run(),
    ages: Sequence[int] = (0, 1, 3, 7, 14, 29, 60),
) -> DataFrame:
    """Measure how fast weekly cohorts are decided, to check the rolling window is long enough."""
    _, end_date = run.finished_days
    return decisions.compute_cohort_maturation(
        run.logs(spark, data_dir), ages, end_date, run.settings
    )


def assignee_at_decision(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Return each order's assignee as of its first decision, along with its current assignee."""
    return decisions.assignee_at_decision(run.logs(spark, data_dir), run.settings)


def denial_overturns(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Summarize true first-pass approvals, overturned denials and the dollar amount recovered."""
    return decisions.compute_denial_overturns(run.logs(spark, data_dir), run.settings)


def resubmissions_after_denial(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Match each denied order to its resubmission within 30 days, if any."""
    return decisions.find_resubmissions(run.logs(spark, data_dir), run.settings)


def late_decisions(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Summarize appointments that passed before a payer decision, and the dollar amount at risk."""
    return decisions.summarize_late_decisions(
        run.logs(spark, data_dir), run.today, run.settings
    )
