"""Reports on order outcomes, their dollar value, and rate card coverage."""

from pyspark.sql import DataFrame, SparkSession

from casetally.plans import value
from casetally.plans.cases import current_orders
from casetally.run import Run


def cohort_scan_rows(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return each resolved order with its outcome and regimen."""
    return value.resolved_orders(run.logs(spark, data_dir), run.settings)


def denial_flag(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Return the orders classified as denials, with the supporting evidence."""
    return value.denials(run.logs(spark, data_dir), run.settings)


def rate_card_price(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Look up each live order's modality and price in the default rate card."""
    priced_orders = run.settings.with_price(
        current_orders(run.logs(spark, data_dir), run.settings)
    )
    return priced_orders.select("org_id", "order_id", "modality", "price_usd")


def scan_value_totals(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Sum authorized, exempt, denied and unresolved dollars by tenant, month and modality."""
    return value.compute_monthly_value(run.logs(spark, data_dir), run.settings)


def top_denied_regimens(
    spark: SparkSession, data_dir: str, run: Run = Run(), top_n: int = 10
) -> DataFrame:
    """Return each tenant's top regimens by denied dollar amount."""
    return value.get_top_denied_regimens(run.logs(spark, data_dir), top_n, run.settings)


def rate_rule_audit(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Find regimen names that match zero or multiple default rate rules."""
    return value.find_rate_card_gaps(run.logs(spark, data_dir), run.settings)


def unpriced_regimen_matches(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Fuzzy-match regimens left unpriced by a misspelling to the closest priced name."""
    return value.suggest_spelling_corrections(run.logs(spark, data_dir), run.settings)
