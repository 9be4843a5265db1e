"""A quality classifier that learns passage importance from document-level labels.

A document is a bag of passages, which are encoded, pooled with gated attention and then scored.
See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). The model
has a few thousand parameters regardless of corpus size, and scoring requires no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from casetally.llm.passages import NUM_FEATURES, PassageBags, build_passage_bags
from casetally.llm.tasks import batch_by_size
from casetally.llm.training import (
    MAX_EXAMPLES,
    SHARD_BYTES,
    fit,
    sample_labelled_examples,
    sigmoid,
)

ENCODING_SIZE = 32
ATTENTION_SIZE = 16

NUM_EPOCHS = 3
STEPS_PER_EPOCH = 300
BATCH_SIZE = 32
LEARNING_RATE = 0.005
WEIGHT_DECAY = 1e-4

type Parameters = dict[str, np.ndarray]


class Activations(NamedTuple):
    """Forward pass outputs. ``pooled`` and ``logits`` are per document; the rest, per passage."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    parameters: Parameters

    @classmethod
    def untrained(cls, seed: int = 0) -> Self:
        """Initialize a model that scores every text 0.5."""
        rng = np.random.default_rng(seed)

        def init_weights(*shape: int) -> np.ndarray:
            return rng.normal(scale=shape[0] ** -0.5, size=shape)

        return cls(
            {
                "encoder": init_weights(NUM_FEATURES, ENCODING_SIZE),
                "encoder_bias": np.zeros(ENCODING_SIZE),
                "content": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
                "gate": init_weights(ENCODING_SIZE, ATTENTION_SIZE),
                "attention": init_weights(ATTENTION_SIZE),
                "output": np.zeros(ENCODING_SIZE),
                "output_bias": np.zeros(1),
            }
        )

    def forward(self, bags: PassageBags) -> Activations:
        weights, starts = self.parameters, bags.starts
        encoded = np.tanh(bags.features @ weights["encoder"] + weights["encoder_bias"])
        content = np.tanh(encoded @ weights["content"])
        gate = sigmoid(encoded @ weights["gate"])
        scores = (content * gate) @ weights["attention"]
        attention = np.exp(
            scores - np.maximum.reduceat(scores, starts).repeat(bags.sizes)
        )
        attention /= np.add.reduceat(attention, starts).repeat(bags.sizes)
        pooled = np.add.reduceat(attention[:, None] * encoded, starts)
        logits = pooled @ weights["output"] + weights["output_bias"]
        return Activations(encoded, content, gate, attention, pooled, logits)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        # Round because the low-order bits of a matrix product depend on the batch's other rows.
        return sigmoid(self.forward(build_passage_bags(texts)).logits).round(9)

    def gradients(self, bags: PassageBags, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the cross-entropy loss, averaged over documents."""
        weights = self.parameters
        encoded, content, gate, attention, pooled, logits = self.forward(bags)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        grad_pooled = np.outer(grad_logits, weights["output"]).repeat(
            bags.sizes, axis=0
        )
        centered = encoded - pooled.repeat(bags.sizes, axis=0)
        grad_scores = attention * (grad_pooled * centered).sum(axis=1)
        grad_gated = np.outer(grad_scores, weights["attention"])
        grad_content = grad_gated * gate * (1 - content**2)
        grad_gate = grad_gated * content * gate * (1 - gate)
        grad_encoded = (1 - encoded**2) * (
            attention[:, None] * grad_pooled
            + grad_content @ weights["content"].T
            + grad_gate @ weights["gate"].T
        )
        return {
            "encoder": bags.features.T @ grad_encoded,
            "encoder_bias": grad_encoded.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": (content * gate).T @ grad_scores,
            "output": pooled.T @ grad_logits,
            "output_bias": grad_logits.sum(keepdims=True),
        }

    def trained(self, texts: pa.Array, labels: np.ndarray, seed: Sequence[int]) -> Self:
        """Train a copy for ``STEPS_PER_EPOCH`` Adam steps, decaying the learning rate to zero."""
        bags = PassageBags.joined(
            [build_passage_bags(batch) for batch in batch_by_size(texts)]
        )
        rng = np.random.default_rng(seed)
        model = type(self)(
            {name: value.copy() for name, value in self.parameters.items()}
        )
        first_moment, second_moment = (
            dict.fromkeys(self.parameters, 0.0) for _ in range(2)
        )
        for step in range(1, STEPS_PER_EPOCH + 1):
            batch_indices = rng.integers(len(labels), size=BATCH_SIZE)
            step_size = LEARNING_RATE * (1 - (step - 1) / STEPS_PER_EPOCH)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, gradient in model.gradients(
                bags.take(batch_indices), labels[batch_indices]
            ).items():
                gradient += WEIGHT_DECAY * model.parameters[name]
                first_moment[name] = 0.9 * first_moment[name] + 0.1 * gradient
                second_moment[name] = 0.999 * second_moment[name] + 0.001 * gradient**2
                model.parameters[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-8)
                )
        return model

    def mixed(self, replicas: Sequence[Self]) -> Self:
        def average_parameter(name: str) -> np.ndarray:
            return np.mean([replica.parameters[name] for replica in replicas], axis=0)

        return type(self)({name: average_parameter(name) for name in self.parameters})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    shard_bytes: int = SHARD_BYTES,
) -> AttentionModel:
    """Train a model on the full text of at most ``max_examples`` labelled documents.

    See ``sample_labelled_examples`` for the ``labels`` format. With no labels, the model scores
    every text 0.5. Apply it with ``training.classify``, which reads every passage of each document.
    """
    examples = sample_labelled_examples(docs, labels, max_examples)
    return fit(AttentionModel.untrained(), examples, NUM_EPOCHS, shard_bytes)
