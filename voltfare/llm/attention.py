"""A small gated-attention network for multiple-instance learning (Ilse et al., 2018).

    h = tanh(x E)                                      instance embedding
    a = softmax((tanh(h V) * sigmoid(h U)) w)          attention weights within each bag
    score = sigmoid(sum(a h) c)                        bag score from attention pooling

Only bags have labels. Bags are stored contiguously in one matrix and must be non-empty. Instances
are processed in chunks and reduced to two scalars each, so even large bags use little memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from voltfare.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

CHUNK_INSTANCES = 2048


@dataclass(frozen=True)
class TrainingConfig:
    """Network dimensions and Adam optimizer hyperparameters."""

    hidden: int = 32
    gates: int = 16
    steps: int = 1000
    bags_per_step: int = 64
    learning_rate: float = 0.01
    weight_decay: float = 1e-4
    seed: int = 42


class GatedAttention:
    """Gated-attention bag classifier. Scores every bag 0.5 before training."""

    def __init__(self, features: int, training: TrainingConfig) -> None:
        rng = np.random.default_rng(training.seed)

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        self.weights = {
            "encoder": init_weights(features, training.hidden),
            "encoder_bias": np.zeros(training.hidden),
            "content": init_weights(training.hidden, training.gates),
            "gate": init_weights(training.hidden, training.gates),
            "attention": init_weights(training.gates),
            "classifier": np.zeros(training.hidden),
            "classifier_bias": np.zeros(1),
        }

    def predict(
        self, instances: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each bag's score and each instance's attention weight within its bag."""
        attn_logits, instance_logits = self._assess(
            instances, np.arange(len(instances))
        )
        scores, attention, _ = self._pool(
            attn_logits, instance_logits, np.diff(offsets)
        )
        return scores, attention

    def gradients(
        self,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        batch: np.ndarray | None = None,
    ) -> dict:
        """Compute each weight's gradient of the mean cross-entropy over a ``batch`` of bags.

        The batch defaults to all bags. Repeated bags are weighted by their count, not duplicated.
        """
        bags, counts = np.unique(
            range(len(labels)) if batch is None else batch, return_counts=True
        )
        sizes = offsets[bags + 1] - offsets[bags]
        rows = concat_ranges(offsets[bags], sizes)
        bag_indices = parent_indices(sizes)
        attn_logits, instance_logits = self._assess(instances, rows)
        scores, attention, pooled = self._pool(attn_logits, instance_logits, sizes)
        d_bag_logits = (scores - labels[bags]) * counts / counts.sum()
        d_instance_logits = d_bag_logits[bag_indices] * attention
        d_attn_logits = d_instance_logits * (instance_logits - pooled[bag_indices])

        grads = {"classifier_bias": d_bag_logits.sum(keepdims=True)}
        for span, chunk in _iter_chunks(instances, rows):
            for name, grad in self._backward(
                chunk, d_attn_logits[span], d_instance_logits[span]
            ).items():
                grads[name] = grads.get(name, 0) + grad
        return grads

    def fit(
        self,
        instances: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> None:
        """Train with Adam on random mini-batches of whole bags, with linear learning rate decay."""
        rng = np.random.default_rng(training.seed)
        exp_avg = dict.fromkeys(self.weights, 0.0)
        exp_avg_sq = dict.fromkeys(self.weights, 0.0)
        for step in range(1, training.steps + 1):
            batch = rng.integers(len(labels), size=training.bags_per_step)
            lr = training.learning_rate * (1 - (step - 1) / training.steps)
            lr *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for name, grad in self.gradients(instances, offsets, labels, batch).items():
                grad += training.weight_decay * self.weights[name]
                exp_avg[name] = 0.9 * exp_avg[name] + 0.1 * grad
                exp_avg_sq[name] = 0.999 * exp_avg_sq[name] + 0.001 * grad**2
                self.weights[name] -= (
                    lr * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                )

    def _forward(self, chunk: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weights = self.weights
        encoded = np.tanh(chunk @ weights["encoder"] + weights["encoder_bias"])
        return (
            encoded,
            np.tanh(encoded @ weights["content"]),
            _sigmoid(encoded @ weights["gate"]),
        )

    def _assess(
        self, instances: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the attention logit and classifier logit of each instance in ``rows``."""
        attn_logits, instance_logits = np.empty((2, len(rows)))
        for span, chunk in _iter_chunks(instances, rows):
            encoded, content, gate = self._forward(chunk)
            attn_logits[span] = (content * gate) @ self.weights["attention"]
            instance_logits[span] = encoded @ self.weights["classifier"]
        return attn_logits, instance_logits

    def _pool(
        self, attn_logits: np.ndarray, instance_logits: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bag scores, instance attention weights and attention-pooled logits per bag."""
        starts = sizes_to_offsets(sizes)[:-1]
        bag_indices = parent_indices(sizes)
        attention = np.exp(
            attn_logits - np.maximum.reduceat(attn_logits, starts)[bag_indices]
        )
        attention /= np.add.reduceat(attention, starts)[bag_indices]
        pooled = np.add.reduceat(attention * instance_logits, starts)
        return _sigmoid(pooled + self.weights["classifier_bias"]), attention, pooled

    def _backward(
        self,
        chunk: np.ndarray,
        d_attn_logits: np.ndarray,
        d_instance_logits: np.ndarray,
    ) -> dict:
        weights, (encoded, content, gate) = self.weights, self._forward(chunk)
        d_gated = np.outer(d_attn_logits, weights["attention"])
        d_content = d_gated * gate * (1 - content**2)
        d_gate = d_gated * content * gate * (1 - gate)
        d_encoded = np.outer(d_instance_logits, weights["classifier"])
        d_encoded += d_content @ weights["content"].T + d_gate @ weights["gate"].T
        d_encoded *= 1 - encoded**2
        return {
            "encoder": chunk.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": encoded.T @ d_content,
            "gate": encoded.T @ d_gate,
            "attention": (content * gate).T @ d_attn_logits,
            "classifier": encoded.T @ d_instance_logits,
        }


def _iter_chunks(
    instances: np.ndarray, rows: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    for start in range(0, len(rows), CHUNK_INSTANCES):
        span = slice(start, start + CHUNK_INSTANCES)
        yield span, instances[rows[span]].astype(float)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
