"""Per-tenant settings and rate cards loaded from tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    bool_and,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    lower,
    rlike,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
)

from casetally.functions import ColumnOrName, as_column
from casetally.functions.dates import is_iana_zone
from casetally.functions.patterns import is_valid_regex, to_java_regex
from casetally.settings import (
    DASHBOARD_LISTS,
    DEFAULT_SETTINGS,
    Settings,
    normalize_regimen_name,
)
from casetally.sources.scratch import broadcast_if_small
from casetally.sources.tables import RATE_RULES, TENANT_SETTINGS, create_empty_df

# Spark compiles a literal regex once, but recompiles a regex from a column for every row. Inline
# up to this many of the most frequent patterns as literals; the rest use the slower per-row path.
MAX_COMPILED_PATTERNS = 64


class TenantSettings:
    """Applies per-tenant settings to all tenants in a single query plan; see ``Rules``.

    Null settings and tenants without rate rules fall back to ``defaults``. Tenants with an invalid
    time zone or pattern are excluded from all results, so they cannot fail the job for other
    tenants, and are reported by ``problems``. With ``listed_only``, tenants that have no row in
    ``settings`` are also excluded.
    """

    def __init__(
        self,
        settings: DataFrame | None = None,
        rate_rules: DataFrame | None = None,
        defaults: Settings = DEFAULT_SETTINGS,
        listed_only: bool = False,
    ) -> None:
        if settings is None and rate_rules is None:
            raise ValueError("give a table of settings, a table of rate rules, or both")
        if settings is None:
            settings = create_empty_df(rate_rules.sparkSession, TENANT_SETTINGS.columns)
        if rate_rules is None:
            rate_rules = create_empty_df(settings.sparkSession, RATE_RULES.columns)
        self.defaults = defaults
        self._listed_only = listed_only
        rate_cards = _build_rate_cards(rate_rules)
        tenants = settings.join(rate_cards, "org_id", "left" if listed_only else "full")
        self._table = broadcast_if_small(_sanitize_settings(tenants))

    def problems(self) -> DataFrame:
        """Return the tenants with invalid settings, with the reason in ``problem``."""
        return self._table.select("org_id", "_own.problem").dropna()

    def column(self, setting: str) -> Column:
        return coalesce(f"_own.{setting}", self.defaults.column(setting))

    def lists(self, setting: str, label: ColumnOrName) -> Column:
        if setting not in DASHBOARD_LISTS:
            return self.defaults.lists(setting, label)
        in_tenant_list = array_contains(f"_own.{setting}", as_column(label))
        return coalesce(in_tenant_list, self.defaults.lists(setting, label))

    def apply(self, df: DataFrame, **columns: Column) -> DataFrame:
        joined_df = df.join(
            self._table, "org_id", "inner" if self._listed_only else "left"
        )
        return joined_df.where("_own.problem IS NULL").withColumns(columns).drop("_own")

    def with_price(
        self, df: DataFrame, regimen: ColumnOrName = "regimen_name"
    ) -> DataFrame:
        """Add ``price_usd``, the matching tenant rule's ``rule_no``, and ``default_price_usd``."""
        rate_card = col("_own.rate_card")
        first_match = aggregate(
            rate_card,
            get(rate_card, -1),
            lambda acc, rule: coalesce(acc, when(self._matches(rule["regex"]), rule)),
        )
        base_df = (
            self.defaults.with_price(df, regimen)
            .withColumnRenamed("price_usd", "default_price_usd")
            .withColumn("_name", normalize_regimen_name(regimen))
        )
        return self.apply(
            base_df, _rule=first_match, _has_card=rate_card.isNotNull()
        ).selectExpr(
            *df.columns,
            "_rule.rule_no",
            "IF(_has_card, coalesce(_rule.value_usd, 0), default_price_usd) AS price_usd",
            "default_price_usd",
        )

    def tenants(self, log: DataFrame) -> DataFrame:
        tenant_ids = self._table.select("org_id")
        if not self._listed_only:
            tenant_ids = self.defaults.tenants(tenant_ids.union(log.select("org_id")))
        return self.apply(tenant_ids)

    def widest(self, first: Column, last: Column) -> tuple[Column, Column]:
        # Add an all-null row to represent unlisted tenants, which use the defaults.
        unlisted = self._table.sparkSession.range(1).drop("id")
        all_tenants = self._table.unionByName(unlisted, allowMissingColumns=True)
        bounds = all_tenants.agg(
            F.min(unix_date(first)), F.max(unix_date(last))
        ).first()
        return tuple(date_from_unix_date(lit(epoch_day)) for epoch_day in bounds)

    def _matches(self, regex: Column) -> Column:
        name = col("_name")
        matches = when(name.isNull(), False)
        for pattern in self._common_patterns:
            matches = matches.when(regex == pattern, name.rlike(pattern))
        return matches.otherwise(rlike(name, regex))

    @cached_property
    def _common_patterns(self) -> list[str]:
        pattern_counts = (
            self._table.where("_own.problem IS NULL")
            .select(explode("_own.rate_card.regex").alias("regex"))
            .groupBy("regex")
            .count()
        )
        ranked = pattern_counts.orderBy(desc("count"), "regex")
        return [row.regex for row in ranked.take(MAX_COMPILED_PATTERNS)]


def _build_rate_cards(rate_rules: DataFrame) -> DataFrame:
    """Collect each tenant's rules into one array sorted by ``rule_no`` to avoid join fan-out."""
    case_flag_sql = "IF(contains(flags, 'i'), 'i', '')"
    rules = rate_rules.withColumn(
        "regex", expr(to_java_regex("pattern", case_flag_sql))
    )
    rules = rules.withColumn("is_valid", is_valid_regex(col("regex")))
    return rules.groupBy("org_id").agg(
        sort_array(collect_list(struct("rule_no", "regex", "value_usd"))).alias(
            "rate_card"
        ),
        bool_and("is_valid").alias("valid_patterns"),
    )


def _sanitize_settings(tenants: DataFrame) -> DataFrame:
    """Return ``org_id`` and the settings struct ``_own``, nulling values that could fail a job."""
    time_zone = col("time_zone")
    problem = when(
        ~is_iana_zone(time_zone) & time_zone.isNotNull(), "bad_time_zone"
    ).when(~col("valid_patterns"), "invalid_pattern")
    normalized_lists = {
        name: transform(array_compact(name), lambda label: lower(label))
        for name in DASHBOARD_LISTS
    }
    validated_columns = {
        name: when(isnull("problem"), col(name)) for name in ("time_zone", "rate_card")
    }
    return (
        tenants.withColumn("problem", problem)
        .withColumns(normalized_lists | validated_columns)
        .select("org_id", struct("*").alias("_own"))
    )
