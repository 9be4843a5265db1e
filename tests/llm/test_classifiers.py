import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from casetally.llm import queries
from casetally.llm.hashing import WordSpans
from casetally.llm.passages import PASSAGE_WORDS, build_passage_bags
from casetally.llm.quality_classifier import AttentionModel, fit_quality_model
from casetally.llm.toxicity import Ftrl, features, fit_toxicity_model
from casetally.llm.training import classify, sample_labelled_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    sample,
    with_clashing_columns,
)
from tests.support import make_df, to_sorted_tuples

# Synthetic spam and toxic phrases.
JUNK = "BUY!!! NOW$$$ " * 25
INSULT = "you grumbleworm"

LABEL_SCHEMA = "doc_id bigint, label int"


def make_labeled_texts(
    seed: int, count: int, phrase: str, n_words: int
) -> tuple[list[str], np.ndarray]:
    """Return texts and labels. Every fourth text has label 1 and ``phrase`` at a random offset."""
    rng = random.Random(seed)
    positive_mask = np.arange(count) % 4 == 0
    offsets = (rng.randrange(n_words) for _ in positive_mask)
    texts = [
        f"{generate_text(rng, offset)} {phrase if is_positive else ''} {generate_text(rng, n_words - offset)}"
        for offset, is_positive in zip(offsets, positive_mask, strict=True)
    ]
    return texts, positive_mask.astype(int)


def test_word_hashes_match_iff_words_are_equal():
    texts = [
        "a ab  abcdefgh abcdefghi\nabcdefghj a",
        "",
        "é " + "x" * 99 + " ab " + "x" * 100,
    ]
    spans = WordSpans.split(pa.array(texts), b" \n")
    words = " ".join(texts).split()
    assert spans.counts.tolist() == [6, 0, 4]
    pairs = set(zip(words, spans.hashes, strict=True))
    assert len(pairs) == len(set(spans.hashes)) == len(set(words))


def test_passages_cover_all_words_regardless_of_batching():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "w " * PASSAGE_WORDS,
        "",
        "w " * (100 * PASSAGE_WORDS + 1),
        "",
    ]
    batch_bags = build_passage_bags(pa.array(texts))
    assert batch_bags.sizes[-4:].tolist() == [1, 1, 101, 1]
    per_text_features = [
        build_passage_bags(pa.array([text])).features for text in texts
    ]
    assert np.array_equal(batch_bags.features, np.concatenate(per_text_features))


def test_gradients_match_finite_differences():
    texts, labels = make_labeled_texts(0, 4, JUNK, 200)
    bags = build_passage_bags(pa.array(texts))
    model = AttentionModel.untrained()
    rng = np.random.default_rng(0)
    model.parameters["output"] += rng.normal(size=model.parameters["output"].shape)

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = AttentionModel(
            model.parameters | {name: model.parameters[name] + delta}
        )
        logits = perturbed.forward(bags).logits
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in model.gradients(bags, labels).items():
        step = 1e-5 * rng.normal(size=gradient.shape)
        central_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert np.sum(gradient * step) == pytest.approx(
            central_diff, rel=1e-4, abs=1e-14
        )


def test_attention_locates_spam_passage_from_document_labels():
    texts, is_spam = make_labeled_texts(1, 200, JUNK, 600)
    model = AttentionModel.untrained().trained(pa.array(texts), 1 - is_spam, seed=[0])
    long_texts = pa.array(
        [generate_text(random.Random(2), 2000) + suffix for suffix in (" " + JUNK, "")]
    )
    bags = build_passage_bags(long_texts)
    assert model.forward(bags).attention[: bags.sizes[0]].argmax() == bags.sizes[0] - 1
    assert (model.probabilities(long_texts) >= 0.7).tolist() == [False, True]


def test_ftrl_learns_skip_gram_with_sparse_weights():
    def make_examples(seed: int) -> tuple[pa.Array, np.ndarray]:
        rng = random.Random(seed)
        labels = np.arange(400) % 2
        templates = ["{} mud {} eat {}", "{} eat {} mud {}"]
        fillers = (
            (generate_text(rng, 20), generate_text(rng, 1), generate_text(rng, 20))
            for _ in labels
        )
        return (
            pa.array(
                [templates[n % 2].format(*args) for n, args in enumerate(fillers)]
            ),
            labels,
        )

    texts, labels = make_examples(0)
    learner = Ftrl().trained(texts, labels, seed=[0])
    model = learner.model()
    assert len(model.buckets) < 0.01 * len(set(features(texts).buckets))
    assert ((model.probabilities(make_examples(1)[0]) >= 0.7) == labels).mean() > 0.98
    assert learner.mixed([learner, learner]).model().weights == pytest.approx(
        model.weights
    )
    assert not len(Ftrl(l1=1e9).trained(texts, labels, seed=[0]).model().buckets)


@pytest.mark.parametrize(
    ("fit", "phrase"), [(fit_quality_model, JUNK), (fit_toxicity_model, INSULT)]
)
def test_sharded_training_and_scoring_handle_edge_cases(spark, fit, phrase):
    texts, y_true = make_labeled_texts(3, 600, phrase, 40)
    texts += [*EDGE_CASE_TEXTS, generate_text(random.Random(0), 300_000), texts[0]]
    docs = with_clashing_columns(
        documents(spark, texts), "key", "label", "shard", "score"
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [*enumerate(y_true[:450].tolist()), (600, 0), (601, 0)]
    )
    model = fit(docs, labels, shard_bytes=40_000)
    scored = classify(docs, model).drop("text").toArrow().sort_by("doc_id").to_pydict()
    assert scored["predicted"][450:600] == y_true[450:].tolist()
    assert all(0 <= score <= 1 for score in scored["score"])
    assert (scored["score"][600], scored["score"][0]) == (
        scored["score"][601],
        scored["score"][-1],
    )
    assert (scored["predicted"][-2], set(scored["label"])) == (0, {"mine"})
    refit_model = fit(docs.repartition(5), labels.repartition(3), shard_bytes=40_000)
    assert (
        refit_model.probabilities(pa.array(texts[:600])).tolist()
        == scored["score"][:600]
    )


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_handles_empty_labels_and_documents(spark, fit):
    empty_docs = documents(spark, [])
    model = fit(empty_docs, make_df(spark, LABEL_SCHEMA, []))
    assert column(classify(documents(spark, [None, "text"]), model), "score") == [
        0.5,
        0.5,
    ]
    assert classify(empty_docs, model).isEmpty()


def test_sampling_respects_limit_and_handles_null_and_conflicting_labels(spark):
    docs = make_df(
        spark, "doc_id bigint, text string", [(1, "a"), (1, "b"), (2, None), (3, "c")]
    )
    labels = make_df(
        spark, LABEL_SCHEMA, [(1, 1), (1, 0), (2, 1), (3, None), (None, 1)]
    )
    assert to_sorted_tuples(
        sample_labelled_examples(docs, labels, 9), "text", "label"
    ) == [("", 1.0), ("b", 0.5)]
    assert sample_labelled_examples(docs, labels, 1).count() == 1


@pytest.mark.parametrize(
    ("report", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 2, 4),
        (queries.toxicity_scores, "toxic", 1, 3),
    ],
)
def test_reports_are_accurate_on_held_out_labels(
    spark, data_root, tmp_path, report, label, fold, folds
):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % folds == fold

    # Flip the held-out labels so that any leakage into training shows up as lower accuracy.
    true_labels = dict(
        to_sorted_tuples(sample(data_root / "sf0.1", "labels"), "doc_id", label)
    )
    corrupted_labels = [
        value ^ is_held_out(doc_id) for doc_id, value in true_labels.items()
    ]
    labels = pa.table({"doc_id": list(true_labels), label: corrupted_labels})
    pq.write_table(labels, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )

    confusion_matrix = Counter()
    for doc_id, held_out, score, predicted in to_sorted_tuples(
        report(spark, str(tmp_path))
    ):
        assert (held_out, predicted) == (is_held_out(doc_id), score >= 0.7)
        confusion_matrix[true_labels.get(doc_id), predicted] += held_out
    for value in (0, 1):
        assert confusion_matrix[value, value] > 10 * confusion_matrix[value, 1 - value]
        assert confusion_matrix[value, value] > 10 * confusion_matrix[1 - value, value]
