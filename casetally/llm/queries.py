"""Ready-to-run corpus reports: each takes a session and a data folder and returns a DataFrame.

Each report applies one operator to a full table in the folder. Where an operator returns texts or
tokens, the report outputs their digests, so that two runs can be compared cheaply.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from casetally.llm.bpe import round_trip
from casetally.llm.html_extraction import extract_main_text
from casetally.llm.line_dedup import drop_common_lines
from casetally.llm.mixing import assign_cyclic_weights, plan_mix
from casetally.llm.quality_classifier import fit_quality_model
from casetally.llm.quality_rules import LikelihoodRatio, apply_quality_rules
from casetally.llm.simhash import near_duplicate_groups
from casetally.llm.token_counts import count_tokens
from casetally.llm.top_k import quantize, top_k
from casetally.llm.toxicity import fit_toxicity_model
from casetally.llm.training import classify
from casetally.sources.scratch import broadcast_if_small

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def get_reference_sql(report: str) -> str:
    """Return the report's reference DuckDB query, which reads views named after the tables."""
    return (files(__package__) / "sql" / f"{report}.sql").read_text(encoding="utf-8")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def _read_labels(
    spark: SparkSession, folder: str, label_col: str, held_out: Column
) -> DataFrame:
    labels = read_table(spark, folder, "labels").where(~held_out)
    return labels.select("doc_id", col(label_col).alias("label"))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quality labels for training, holding out one of four folds."""
    return _read_labels(spark, folder, "quality", _in_fold(2, 4))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = extract_main_text(read_table(spark, folder, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality. ``held_out`` documents are excluded from training."""
    docs = read_table(spark, folder, "documents")
    scored = classify(docs, fit_quality_model(docs, quality_labels(spark, folder)))
    return scored.select(
        "doc_id", _in_fold(2, 4).alias("held_out"), "score", "predicted"
    )


def token_digests(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    serialized_ids = array_join(col("token_ids").cast("array<string>"), " ")
    return round_trip(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by quantized inner product."""
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", quantize(col("embedding"), 256).alias("vector")
    )
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    docs = read_table(spark, folder, "documents")
    return count_tokens(
        docs, resolve_tokenizer_path(PIECE_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents; return line counts and a digest of the rest."""
    return drop_common_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. ``held_out`` documents are excluded from training."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, 3)
    scored = classify(
        docs, fit_toxicity_model(docs, _read_labels(spark, folder, "toxic", held_out))
    )
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how many words to take from each document for a corpus-sized weighted mix."""
    docs = read_table(spark, folder, "documents")
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the quality rules, using the documents labelled as high quality as trusted text."""
    docs = read_table(spark, folder, "documents")
    trusted_ids = (
        read_table(spark, folder, "labels")
        .where("quality = 1")
        .select("doc_id")
        .distinct()
    )
    trusted_lookup = broadcast_if_small(trusted_ids.withColumn("is_trusted", lit(True)))
    texts = docs.select("doc_id", "text").join(trusted_lookup, "doc_id", "left")
    return apply_quality_rules(
        docs, LikelihoodRatio.fit(texts, col("is_trusted"))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )
