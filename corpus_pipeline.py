"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents for training.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized to shared storage, so a failure never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from casetally.llm.bpe import round_trip
from casetally.llm.line_dedup import drop_common_lines
from casetally.llm.mixing import assign_cyclic_weights, apply_mix_plan, plan_mix
from casetally.llm.quality_classifier import fit_quality_model
from casetally.llm.queries import (
    SOURCE_WEIGHTS,
    WORD_TOKENIZER,
    quality_labels,
    read_table,
    resolve_tokenizer_path,
)
from casetally.llm.simhash import drop_near_duplicates
from casetally.llm.training import classify
from casetally.sources.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter ``docs`` with a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts are scored like any other. With no labels, all documents are dropped.
    """
    model = fit_quality_model(
        read_table(spark, sf_dir, "documents"), quality_labels(spark, sf_dir)
    )
    return classify(docs, model).where("predicted = 1").select(DOCUMENT_COLUMNS)


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove all occurrences of lines found in ten or more documents. Null text becomes empty."""
    return _recompute_n_chars(
        drop_common_lines(docs).withColumn("text", col("kept_text"))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the total word count.

    Upsampled documents appear as duplicate rows. Documents with no words are never sampled.
    """
    return _recompute_n_chars(
        apply_mix_plan(plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token IDs and their decoded text, which is what the model will see."""
    return round_trip(docs, resolve_tokenizer_path(WORD_TOKENIZER)).selectExpr(
        "doc_id",
        "lang",
        "source",
        "BIGINT(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded",
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_common_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, using only its ``DOCUMENT_COLUMNS``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
