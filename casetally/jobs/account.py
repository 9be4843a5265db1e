"""Write sync results and report the outcome for every requested day.

A day's ``outcome`` is ``added``, ``replaced`` or the reason nothing was written:
``unknown_tenant``, ``weekend`` or ``no_cases``. Without it, a mistyped tenant or a skipped date
would look like a successful sync.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from casetally.functions.dates import is_weekend
from casetally.plans.cases import DAY_KEY
from casetally.plans.figures import USD_COLUMNS
from casetally.session import SMALL_SPLITS_CONF, default_conf
from casetally.settings import Rules
from casetally.sources.scratch import materialize
from casetally.sources.summary_table import SummaryTable

WRITTEN_VALUES = ("month_label", "cases_added", *USD_COLUMNS)


def publish(dashboard_df: DataFrame, table: SummaryTable) -> DataFrame:
    """Upsert dashboard rows and return their keys and values; ``was_stored`` flags updates."""
    existing_keys_df = table.read().select(*DAY_KEY, lit(True).alias("was_stored"))
    with default_conf(dashboard_df.sparkSession, SMALL_SPLITS_CONF):
        written_df = materialize(
            dashboard_df.join(existing_keys_df, DAY_KEY, "left").fillna(
                {"was_stored": False}
            )
        )
    table.upsert(written_df)
    return written_df.select(*DAY_KEY, *WRITTEN_VALUES, "was_stored")


def with_outcomes(
    days_df: DataFrame, written_df: DataFrame, tenants_df: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``outcome`` and ``WRITTEN_VALUES`` to each day. ``tenants_df`` lists known tenants."""
    outcome = (
        when(col("was_stored"), "replaced")
        .when(~col("was_stored"), "added")
        .when(isnull("is_known"), "unknown_tenant")
        .when(is_weekend("report_date") & rules.column("skip_weekends"), "weekend")
        .otherwise("no_cases")
    )
    known_tenants_df = tenants_df.withColumn("is_known", lit(True))
    joined_df = days_df.join(written_df, DAY_KEY, "left").join(
        known_tenants_df, "org_id", "left"
    )
    return rules.apply(joined_df, outcome=outcome).select(
        *days_df.columns, "outcome", *WRITTEN_VALUES
    )
