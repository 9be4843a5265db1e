"""Patient identity resolution and counts by medical record number (MRN), which is tenant-scoped."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    row_number,
    xxhash64,
)

from casetally.functions.dates import format_month
from casetally.operators.components import connected_components
from casetally.plans.cases import (
    DAY_KEY,
    build_cases,
    current_orders,
    get_cohort_orders,
)
from casetally.settings import DEFAULT_SETTINGS, Settings
from casetally.sources.logs import ChangeLogs

# 2 ** 14 registers take at most 16 KB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14


def build_identity_clusters(logs: ChangeLogs) -> DataFrame:
    """Cluster MRNs that are linked, directly or transitively, by orders and charts.

    Each cluster is identified by its smallest MRN. Empty and all-zero MRNs are excluded because
    they are placeholders and would link unrelated patients.
    """

    def is_valid_mrn(column_name: str) -> Column:
        return col(column_name).rlike("[^0]")

    edges = (
        build_cases(current_orders(logs), logs)
        .where(is_valid_mrn("patient_id") & is_valid_mrn("chart_mrn"))
        .selectExpr("org_id AS graph", "patient_id AS a", "chart_mrn AS b")
    )
    return connected_components(edges).toDF(
        "org_id", "mrn", "identity_mrn", "cluster_size"
    )


def build_daily_sketches(
    logs: ChangeLogs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count cases with an MRN and build a HyperLogLog sketch of the MRNs, per tenant and day."""
    # Hash first: sketches skip empty strings, but an empty MRN must count like any other value.
    sketch = hll_sketch_agg(xxhash64("mrn"), SKETCH_PRECISION)
    return (
        build_cases(get_cohort_orders(logs, settings), logs)
        .where("mrn IS NOT NULL")
        .groupBy(DAY_KEY)
        .agg(count("*").alias("cases"), sketch.alias("sketch"))
    )


def estimate_distinct_patients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct MRNs per tenant and month from sketches, with totals under month ``all``."""
    return (
        sketches.withColumn("month", format_month("report_date"))
        .groupingSets([["org_id", "month"], ["org_id"]], "org_id", "month")
        .agg(
            F.sum("cases").alias("cases"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("patients"),
        )
        .fillna({"month": "all"})
    )


def find_frequent_mrns(
    logs: ChangeLogs, min_percent: int = 1, min_orders: int = 5
) -> DataFrame:
    """Find MRNs so frequent in a tenant's orders that they are probably placeholders or shared.

    At most ``100 / min_percent`` MRNs can qualify, so only each tenant's most frequent MRNs are
    kept and compared with its total. The counts are exact.
    """
    mrn_counts = (
        current_orders(logs)
        .where("patient_id IS NOT NULL")
        .groupBy("org_id", col("patient_id").alias("mrn"))
        .agg(count("*").alias("orders"))
    )
    tenant_totals = mrn_counts.groupBy("org_id").agg(
        F.sum("orders").alias("tenant_orders")
    )
    rank = row_number().over(Window.partitionBy("org_id").orderBy(desc("orders")))
    return (
        mrn_counts.where(col("orders") >= min_orders)
        .withColumn("rank", rank)
        .where(col("rank") <= 100 // min_percent)
        .join(tenant_totals, "org_id")
        .where(col("orders") * 100 >= col("tenant_orders") * min_percent)
        .drop("rank")
    )
