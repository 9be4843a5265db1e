"""Evaluate models on held-out data and approximate aggregates against exact results."""

from datetime import date, timedelta
from itertools import batched, product
from math import ceil, floor
from random import Random
from string import ascii_lowercase

import numpy as np
import pytest

from casetally.models.modality import infer_modalities
from casetally.queries import estimates
from casetally.queries.cases import approx_distinct_patients
from casetally.queries.history import approx_turnaround_quantiles
from casetally.run import Run
from casetally.settings import RateRule, Settings
from casetally.sources.logs import ChangeLogs
from tests.messy import generate_messy_data
from tests.support import (
    assert_same_rows,
    make_comment,
    append_input_files,
    expected,
    to_epoch_millis,
    order,
    status,
    to_sorted_tuples,
)

ORDER = ["org_id", "order_id"]
TRAINING_CUTOFF = Run().training_cutoff


@pytest.fixture(scope="module")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def facts(sample):
    return expected(sample, "decided_orders").to_pandas()


def test_denial_risk_auc_and_calibration_on_held_out_orders(spark, sample, facts):
    scores = estimates.denial_risk_model(spark, sample).toPandas()
    assert len(scores) == (facts.created_at >= TRAINING_CUTOFF).sum()
    assert scores.denial_probability.between(0, 1).all()

    held_out = scores.merge(facts.dropna(subset="denied"), on=ORDER)
    denied = held_out.denied.astype(bool)
    risk = held_out.denial_probability
    roc_auc = (risk.rank()[denied].mean() - (denied.sum() + 1) / 2) / (~denied).sum()
    assert roc_auc >= 0.72
    assert risk.mean() == pytest.approx(denied.mean(), abs=0.04)


def test_turnaround_model_beats_median_baseline_on_held_out_orders(
    spark, sample, facts
):
    decided = facts[facts.hours >= 0]
    training_median = decided[decided.decided_at < TRAINING_CUTOFF].hours.median()
    held_out = (
        estimates.turnaround_model(spark, sample).toPandas().merge(decided, on=ORDER)
    )

    def mean_absolute_log_error(predicted):
        return (np.log1p(held_out.hours) - np.log1p(predicted)).abs().mean()

    assert mean_absolute_log_error(
        held_out.predicted_hours
    ) <= 0.85 * mean_absolute_log_error(training_median)


@pytest.mark.parametrize(
    "model", [estimates.denial_risk_model, estimates.turnaround_model]
)
def test_statuses_at_or_after_cutoff_do_not_leak_into_predictions(
    spark, tmp_path, model
):
    data = generate_messy_data(seed=4)
    cutoff_ms = to_epoch_millis(TRAINING_CUTOFF)
    training_statuses = [
        row for row in data["status_log"] if (row["source_timestamp"] or 0) < cutoff_ms
    ]
    full_dir = append_input_files(tmp_path / "whole", **data)
    truncated_dir = append_input_files(
        tmp_path / "cut", order_log=data["order_log"], status_log=training_statuses
    )
    assert_same_rows(model(spark, full_dir), model(spark, truncated_dir))


def test_turnaround_model_fits_per_tenant_effects_at_high_cardinality(spark, tmp_path):
    hours_by_tenant = {f"t{i}": (24, 456)[i % 2] for i in range(2100)}
    orders, statuses = [], []
    for tenant, hours in hours_by_tenant.items():
        orders.append(order("new", org_id=tenant))
        decided_at = f"2026-04-{1 + hours // 24:02} 05:00"
        for order_id in "abc":
            orders.append(order(order_id, "2026-04-01 05:00", org_id=tenant))
            statuses.append(
                status(order_id, "authorized", at=decided_at, org_id=tenant)
            )
    data_dir = append_input_files(tmp_path, order_log=orders, status_log=statuses)
    predicted = to_sorted_tuples(
        estimates.turnaround_model(spark, data_dir), "org_id", "predicted_hours"
    )
    assert dict(predicted) == pytest.approx(hours_by_tenant, rel=0.01)


def test_models_return_default_scores_without_training_data(spark, tmp_path):
    data_dir = append_input_files(tmp_path, order_log=[order("o1", regimen_name=None)])
    assert to_sorted_tuples(estimates.denial_risk_model(spark, data_dir)) == [
        ("A", "o1", 0.5)
    ]
    assert to_sorted_tuples(estimates.turnaround_model(spark, data_dir)) == [
        ("A", "o1", 0.0)
    ]


@pytest.mark.parametrize(("scale", "ratio"), [("sf0.01", 1.0), ("sf0.1", 0.8)])
def test_forecast_beats_four_week_mean_baseline(spark, data_root, scale, ratio):
    data_dir = str(data_root / scale)
    actuals = expected(data_dir, "summary_spine_join").to_pandas()
    held_out = estimates.intake_forecast(spark, data_dir).toPandas().merge(actuals)
    errors = (
        held_out[["forecast_orders", "baseline_orders"]]
        .sub(held_out.orders, axis=0)
        .abs()
    )
    assert (
        errors.forecast_orders.sum(skipna=False) <= ratio * errors.baseline_orders.sum()
    )

    baseline_window = actuals[
        actuals.report_date.between(date(2026, 5, 25), date(2026, 6, 21))
    ]
    tenant_means = baseline_window.groupby("org_id").orders.mean()
    assert held_out.baseline_orders.tolist() == pytest.approx(
        tenant_means[held_out.org_id].tolist()
    )


def test_forecast_covers_tenants_with_training_data_and_ignores_later_orders(
    spark, tmp_path
):
    training_orders = [
        order("a", "2026-03-01 05:00"),
        order("b", "2026-06-21 05:00", org_id="late"),
    ]
    later_orders = [
        order(f"c{i}", "2026-06-22 05:00", org_id=org) for i, org in enumerate("AAAB")
    ]
    forecast_df = estimates.intake_forecast(
        spark,
        append_input_files(tmp_path / "a", order_log=training_orders + later_orders),
    )
    assert_same_rows(
        forecast_df,
        estimates.intake_forecast(
            spark, append_input_files(tmp_path / "b", order_log=training_orders)
        ),
    )
    forecast_dates = [date(2026, 6, 22) + timedelta(days=n) for n in range(14)]
    assert to_sorted_tuples(forecast_df, "org_id", "report_date") == list(
        product(["A", "late"], forecast_dates)
    )
    assert all(
        0 <= orders < 10
        for (orders,) in to_sorted_tuples(forecast_df, "forecast_orders")
    )


def test_approx_distinct_patients_is_close_to_exact_counts(spark, data_root, messy):
    for data_dir in (str(data_root / "sf0.1"), messy):
        exact_rows = to_sorted_tuples(expected(data_dir, "exact_distinct_patients"))
        for approx_row, exact_row in zip(
            to_sorted_tuples(approx_distinct_patients(spark, data_dir)),
            exact_rows,
            strict=True,
        ):
            assert approx_row[:3] == exact_row[:3]
            assert approx_row[3] == pytest.approx(exact_row[3], rel=0.03)


def test_turnaround_percentile_rank_error_is_within_half_a_percent(
    spark, data_root, messy
):
    for data_dir in (str(data_root / "sf0.1"), messy):
        decided = expected(data_dir, "decided_orders").to_pandas().query("hours >= 0")
        rows = to_sorted_tuples(approx_turnaround_quantiles(spark, data_dir))
        assert len(rows) == 3 * decided.modality.nunique()
        for modality, percentile, count, hours in rows:
            sorted_hours = sorted(decided[decided.modality == modality].hours)
            min_rank = floor(count * (percentile - 0.5) / 100)
            max_rank = ceil(count * (percentile + 0.5) / 100)
            assert count == len(sorted_hours)
            assert (
                sorted_hours[max(min_rank - 1, 0)]
                <= hours
                <= sorted_hours[min(max_rank, count - 1)]
            )


def test_topics_recover_synthetic_denial_reasons_despite_boilerplate(spark, tmp_path):
    # Each synthetic denial comment combines shared boilerplate with one or two reason phrases.
    rng = Random(6)
    reasons = {
        "PET": ["policy expired", "insurance lapsed", "member ineligible"],
        "MRI": ["paperwork absent", "signature missing", "chart unreadable"],
        "CT": ["wrong hospital", "outside network", "provider unlisted"],
    }
    boilerplate = ["Phoned today:", "Portal says", "Please follow up."]
    orders = [order("silent")]
    statuses = [status("silent", "denied")]
    comments = []
    for (regimen, phrases), i in product(reasons.items(), range(40)):
        order_id = f"{regimen}{i}"
        text = " ".join(
            [rng.choice(boilerplate), *rng.sample(phrases, rng.choice([1, 2, 2]))]
        )
        orders.append(order(order_id, regimen_name=regimen))
        comments.append(
            make_comment(
                f"d{order_id}", order_id, "denial", comment_text=". " * 3000 + text
            )
        )
        comments.append(
            make_comment(
                f"n{order_id}", order_id, "note", comment_text=rng.choice(boilerplate)
            )
        )
    comments.append(make_comment("blank", "PET0", "denial", comment_text=None))

    data_dir = append_input_files(
        tmp_path, order_log=orders, status_log=statuses, comment_log=comments
    )
    totals_by_topic = {
        frozenset(keywords.split(", ")): (denied_orders, value_usd)
        for keywords, denied_orders, value_usd in to_sorted_tuples(
            estimates.denial_reason_topics(spark, data_dir),
            "keywords",
            "denied_orders",
            "denial_value_usd",
        )
    }
    expected_keywords = {
        regimen: frozenset(" ".join(phrases).split())
        for regimen, phrases in reasons.items()
    }
    assert totals_by_topic == {
        expected_keywords["PET"]: (40, 40 * 5500),
        expected_keywords["MRI"]: (40, 40 * 3000),
        expected_keywords["CT"]: (40, 40 * 1000),
        frozenset(["(no reason given)"]): (1, 3000),
    }


def test_topics_recover_sixty_common_reasons_and_one_rare_reason(spark, tmp_path):
    # The vocabulary is synthetic. Every comment also contains one word shared by all reasons.
    rng = Random(7)
    reasons = list(
        batched(("".join(rng.choices(ascii_lowercase, k=9)) for _ in range(600)), 10)
    )
    comment_tokens = [rng.sample(words, 6) for words in reasons for _ in range(40)]
    comment_tokens += [["rare", "excuse"]] * 3
    comments = [
        make_comment(
            f"c{i}", "o1", "denial", comment_text=" ".join([*words, "declined"])
        )
        for i, words in enumerate(comment_tokens)
    ]
    topics_df = estimates.denial_reason_topics(
        spark, append_input_files(tmp_path, comment_log=comments)
    )
    topic_counts = [
        (set(words.split(", ")), count)
        for words, count in to_sorted_tuples(topics_df, "keywords", "comments")
    ]
    assert len(topic_counts) == 61
    assert ({"rare", "excuse"}, 3) in topic_counts
    for reason_words in reasons:
        assert [
            count for words, count in topic_counts if words <= set(reason_words)
        ] == [40]


@pytest.mark.parametrize(
    "texts", [[], [None, ""], ["declined"] * 4, ["plan lapsed"] * 4]
)
def test_topic_totals_reconcile_with_missing_or_uninformative_comments(
    spark, tmp_path, texts
):
    comments = [
        make_comment(f"c{i}", "o1", "denial", comment_text=text)
        for i, text in enumerate(texts)
    ]
    data_dir = append_input_files(
        tmp_path,
        order_log=[order("o1")],
        status_log=[status("o1", "denied")],
        comment_log=comments,
    )
    topics = estimates.denial_reason_topics(spark, data_dir).toPandas()
    assert (topics.comments.sum(), topics.denial_value_usd.sum()) == (len(texts), 3000)


def test_infers_modalities_for_typos_and_known_synonyms(spark, tmp_path):
    # The typos are synthetic. None of these regimen names matches the rate card.
    expected_modalities = {
        "mir knee": "mri",
        "3t knee": "mri",
        "mr brain": "mri",
        "tc hip": "ct",
        "ct_pelvis": "ct",
        "computed tomogarphy neck": "ct",
        "ultrasuond liver": "ultrasound",
        "ultrazound liver": "ultrasound",
        "sonogram hip": "ultrasound",
        "xr-ay hip": "xray",
        "x ray neck": "xray",
        "bone density hip": "other",
        "biopsy liver with contrast": "other",
        "to be confirmed": "other",
        "???": "other",
        "z" * 2000: "other",
    }
    scans = ["MRI", "3T MRI", "CT", "Computed Tomography", "Ultrasound", "X-Ray"]
    body_parts = ["Knee", "Hip", "Neck", "Liver", "Brain", "Pelvis"]
    names = [
        *map(" ".join, product(scans, body_parts, ["", "with contrast"])),
        *expected_modalities,
        "",
        None,
    ]
    orders = [order(f"o{i}", regimen_name=name) for i, name in enumerate(names)]

    inferred_df = estimates.regimen_modality_classifier(
        spark, append_input_files(tmp_path, order_log=orders)
    )
    predictions = inferred_df.toPandas().set_index("regimen")
    assert predictions.modality.to_dict() == expected_modalities
    assert predictions.confidence.between(0, 1).all()
    assert predictions.estimated_value_usd.sum() == 3 * 3000 + 3 * 1000 + 5 * 300


def test_infers_modalities_without_synonyms_and_leaves_other_procedures_unpriced(
    spark, data_root, tmp_path
):
    # These synthetic names are unioned with the sample data. No synonyms are provided.
    expected_modalities = {
        "rmi elbow": "mri",
        "ultrsound of the wrist": "ultrasound",
        "ultrasnd elbow": "ultrasound",
        "mamogram screening": "mammography",
        "nuclaer stress test": "nuclear",
        "computed tomograhy elbow": "ct",
        "xary elbow": "xray",
        "pte whole body": "pet",
        "biopsy right kidney": "other",
        "open biopsy": "other",
        "bone density scan": "other",
        "cat scan head": "other",
        "myography left": "other",
        "right": "other",
    }
    synthetic_dir = append_input_files(
        tmp_path,
        order_log=[order(name, regimen_name=name) for name in expected_modalities],
    )
    sample_logs, synthetic_logs = (
        ChangeLogs.read(spark, data_dir)
        for data_dir in (str(data_root / "sf0.1"), synthetic_dir)
    )
    logs = ChangeLogs(lambda log: sample_logs[log].union(synthetic_logs[log]))
    inferred = dict(
        to_sorted_tuples(infer_modalities(logs, synonyms={}), "regimen", "modality")
    )
    assert {name: inferred[name] for name in expected_modalities} == expected_modalities
    unpriced_prefixes = ("bone density ", "guided biopsy ", "fluoroscopy ")
    is_false_positive = [
        modality != "other"
        for name, modality in inferred.items()
        if name.startswith(unpriced_prefixes)
    ]
    assert np.mean(is_false_positive) < 0.01


def test_matches_typo_in_long_word(spark, tmp_path):
    word = "magneticresonancecholangiopancreatography"
    names = [f"{word} {body_part}" for body_part in ("liver", "duct", "bile")] + [
        word.replace("ch", "k")
    ]
    data_dir = append_input_files(
        tmp_path, order_log=[order(name, regimen_name=name) for name in names]
    )
    settings = Settings(rate_card=(RateRule("mrcp", word, 900),))
    inferred_df = infer_modalities(ChangeLogs.read(spark, data_dir), settings)
    assert to_sorted_tuples(inferred_df, "evidence", "estimated_value_usd") == [
        (word, 900)
    ]
