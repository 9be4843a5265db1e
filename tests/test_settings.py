import pytest

from casetally import RateRule, Settings, TenantSettings, tenant_settings
from casetally.queries.dashboard import configured_resync
from casetally.sources.tables import RATE_RULES, TENANT_SETTINGS
from tests.support import append_input_files, make_df, order, status, to_sorted_tuples

PRICES = {
    5500: ["PET CT", "CT then PET", "Repetitive strain MRI"],
    3000: ["mri brain"],
    2000: ["NM bone", "Nuclear stress"],
    1000: ["CT-Head", "Computed Tomography", "NM SPECT/CT", "éct", "x" * 5000 + " ct"],
    300: ["Mammogram", "US Abdomen", "Ultrasound", "X-Ray", "xray"],
    0: ["CTA Neck", "CT_HEAD", "X Ray", "Sinus", "MRİ", "uſ", " ", None],
}


def make_rate_rule(org_id, rule_no, pattern, value_usd, flags="i"):
    return dict(
        zip(
            RATE_RULES.columns,
            (org_id, rule_no, pattern, flags, value_usd),
            strict=True,
        )
    )


def test_first_matching_default_rule_sets_price(spark):
    rows = [(name, price) for price, names in PRICES.items() for name in names]
    priced_df = Settings().with_price(
        make_df(spark, "regimen_name string, wanted bigint", rows)
    )
    assert to_sorted_tuples(priced_df, "regimen_name", "price_usd") == to_sorted_tuples(
        priced_df, "regimen_name", "wanted"
    )


def test_empty_status_list_and_rate_card_match_nothing(spark):
    settings = Settings(denied_statuses=(), rate_card=())
    priced_df = settings.with_price(
        make_df(spark, "regimen_name string, status string", [("MRI", "")])
    )
    is_denied = settings.lists("denied_statuses", "status")
    assert to_sorted_tuples(priced_df.select("modality", "price_usd", is_denied)) == [
        ("other", 0, False)
    ]


@pytest.mark.parametrize(
    "build",
    [
        lambda: Settings(time_zone="America/Chicgo"),
        lambda: Settings(denied_statuses="denied"),
        lambda: RateRule("ct", "ct", 100, flags="x"),
        lambda: RateRule("ct", "ct", 99.5),
    ],
)
def test_rejects_invalid_settings(build):
    with pytest.raises(ValueError):
        build()


def test_from_toml_rejects_unknown_key(tmp_path):
    (tmp_path / "settings.toml").write_text("lookback = 7")
    with pytest.raises(ValueError, match="lookback"):
        Settings.from_toml(tmp_path / "settings.toml")


def test_misconfigured_tenants_are_reported_without_failing_other_tenants(
    spark, tmp_path
):
    tenants = ["fine", "bad zone", "bad pattern", "unlisted"]
    data_dir = append_input_files(
        tmp_path,
        order_log=[order("o1", org_id=tenant) for tenant in tenants],
        status_log=[status("o1", "authorized", org_id=tenant) for tenant in tenants],
        tenant_settings=[
            {"org_id": "fine"},
            {"org_id": "bad zone", "time_zone": "Mars/Olympus", "require_cases": False},
            {"org_id": "bad pattern", "require_cases": False},
        ],
        rate_rules=[
            make_rate_rule("bad pattern", 1, "mri", 1),
            make_rate_rule("bad pattern", 2, "(ct", 2),
        ],
    )
    summary_df = configured_resync(spark, data_dir)
    assert to_sorted_tuples(summary_df, "org_id", "total_scans_value_usd") == [
        ("fine", 3000)
    ]

    settings = TenantSettings(
        TENANT_SETTINGS.read(spark, data_dir), RATE_RULES.read(spark, data_dir)
    )
    assert to_sorted_tuples(settings.problems()) == [
        ("bad pattern", "invalid_pattern"),
        ("bad zone", "bad_time_zone"),
    ]


def test_pricing_is_unchanged_beyond_compiled_pattern_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tenant_settings, "MAX_COMPILED_PATTERNS", 1)
    rate_card = [
        make_rate_rule("A", 3, ".*", 3),
        make_rate_rule("A", 1, "CT", 0, flags=None),
        make_rate_rule("A", 2, "^ct$", 2),
    ]
    data_dir = append_input_files(
        tmp_path, rate_rules=[*rate_card, make_rate_rule("broken", 1, "[", 1)]
    )
    regimens = [
        ("A", "CT"),
        ("A", " ct\n"),
        ("A", "cta"),
        ("A", " "),
        ("B", "ct"),
        ("broken", "ct"),
    ]
    priced_df = TenantSettings(rate_rules=RATE_RULES.read(spark, data_dir)).with_price(
        make_df(spark, "org_id string, regimen_name string", regimens)
    )
    assert to_sorted_tuples(
        priced_df, "org_id", "regimen_name", "rule_no", "price_usd"
    ) == [
        ("A", " ", None, 0),
        ("A", " ct\n", 2, 2),
        ("A", "CT", 1, 0),
        ("A", "cta", 3, 3),
        ("B", "ct", None, 1000),
    ]
