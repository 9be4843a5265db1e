"""Reports that apply or validate per-tenant settings."""

from pyspark.sql import DataFrame, SparkSession

from casetally.plans import intake, tenants
from casetally.run import Run
from casetally.sources.tables import RATE_RULES, TENANT_SETTINGS
from casetally.tenant_settings import TenantSettings


def tenant_config_check(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Validate the manually edited tenant settings and return problems to review before a sync."""
    logs = run.logs(spark, data_dir)
    settings_df = run.table(TENANT_SETTINGS, spark, data_dir)
    return tenants.find_settings_problems(logs, settings_df)


def publish_gate(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Report whether a single-date sync would publish each day, for every configured tenant."""
    settings_df = run.table(TENANT_SETTINGS, spark, data_dir)
    tenant_settings = TenantSettings(
        settings_df, defaults=run.settings, listed_only=True
    )
    return intake.build_publish_calendar(
        run.logs(spark, data_dir), *run.days, tenant_settings
    )


def tenant_local_dates(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compute each order's date and monthly tab in its tenant's time zone."""
    tenant_settings = TenantSettings(
        run.table(TENANT_SETTINGS, spark, data_dir), defaults=run.settings
    )
    return tenants.compute_local_order_dates(run.logs(spark, data_dir), tenant_settings)


def tenant_rate_card_price(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Compare each order's price under its tenant's rate card and the default rate card."""
    tenant_settings = TenantSettings(
        rate_rules=run.table(RATE_RULES, spark, data_dir), defaults=run.settings
    )
    return tenants.compute_tenant_prices(run.logs(spark, data_dir), tenant_settings)


def unmapped_statuses(
    spark: SparkSession, data_dir: str, run: Run = Run()
) -> DataFrame:
    """Find statuses in use that the tenant's settings do not map to any dashboard column."""
    logs = run.logs(spark, data_dir)
    settings_df = run.table(TENANT_SETTINGS, spark, data_dir)
    return tenants.find_unmapped_statuses(logs, settings_df, run.settings)
