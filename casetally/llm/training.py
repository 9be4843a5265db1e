"""Train classifiers on labelled documents using iterative parameter mixing.

Examples are split into shards of bounded size. In each epoch, every shard trains a replica of the
model in its own task, and the replicas are averaged. Only parameters are collected to the driver.
See McDonald, Hall and Mann, "Distributed Training Strategies for the Structured Perceptron" (2010).
"""

import math
import pickle
from collections.abc import Sequence
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, pmod, xxhash64

from casetally.llm.columns import text_or_empty
from casetally.llm.tasks import ship_library, with_computed_columns
from casetally.sources.scratch import materialize

MAX_EXAMPLES = 20_000
SHARD_BYTES = 8 << 20


class Learner(Protocol):
    def trained(self, texts: pa.Array, labels: np.ndarray, seed: Sequence[int]) -> Self:
        """Return a copy of this learner, trained further on one shard's examples."""

    def mixed(self, replicas: Sequence[Self]) -> Self:
        """Return the average of the replicas trained from this learner."""


class Classifier(Protocol):
    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by hash, returning ``key``, ``text`` and ``label``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Rows where either is null are dropped,
    and multiple labels for an id are averaged. An id with multiple texts yields one example.
    """
    sampled_labels = (
        labels.select("doc_id", col("label").cast("double"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .withColumn("key", xxhash64("doc_id"))
        .orderBy("key")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(broadcast(sampled_labels), "doc_id")
    return examples.groupBy("key", "label").agg(F.max("text").alias("text"))


def fit[L: Learner](
    learner: L, examples: DataFrame, num_epochs: int, shard_bytes: int
) -> L:
    """Train the learner on the output of ``sample_labelled_examples``.

    The result is independent of input partitioning. Empty input returns the learner unchanged.
    """
    ship_library(examples.sparkSession)
    examples = materialize(examples)
    total_bytes = examples.agg(F.sum(octet_length("text") + 1)).first()[0]
    if not total_bytes:
        return learner
    num_shards = math.ceil(total_bytes / shard_bytes)
    sharded_examples = examples.withColumn("shard", pmod("key", lit(num_shards)))
    shards = sharded_examples.repartitionByRange(num_shards, "shard").persist()
    try:
        for epoch in range(num_epochs):
            learner = learner.mixed(_train_replicas(learner, shards, epoch))
    finally:
        shards.unpersist()
    return learner


def _train_replicas[L: Learner](learner: L, shards: DataFrame, epoch: int) -> list[L]:
    def train_shard(examples: pa.Table) -> pa.Table:
        examples, shard_id = examples.sort_by("key"), examples["shard"][0].as_py()
        texts = examples["text"].combine_chunks()
        labels = examples["label"].to_numpy()
        replica = learner.trained(texts, labels, seed=(epoch, shard_id))
        return pa.table({"shard": [shard_id], "copy": [pickle.dumps(replica)]})

    rows = (
        shards.groupBy("shard")
        .applyInArrow(train_shard, "shard bigint, copy binary")
        .collect()
    )
    return [pickle.loads(row["copy"]) for row in sorted(rows)]


def classify(docs: DataFrame, model: Classifier, threshold: float = 0.7) -> DataFrame:
    """Add the model's ``score`` (0 to 1) and ``predicted`` (1 if the score meets the threshold).

    The score depends only on the text. Null texts are scored as empty strings.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> dict[str, pa.Array]:
        return {
            "score": pa.array(broadcast_model.value.probabilities(texts), pa.float64())
        }

    scored = with_computed_columns(
        docs, text_or_empty(), score_batch, {"score": "double"}
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
