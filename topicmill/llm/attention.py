"""Multiple-instance learning with gated attention (Ilse et al. 2018), in NumPy.

Each document is a bag whose instances are its passages. Only bags are labelled; the model learns
which passages determine the label.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from topicmill.kernels.arrow import lengths_to_offsets, spans

HIDDEN_UNITS, ATTENTION_UNITS = 32, 16
BAGS_PER_STEP = 64
LEARNING_RATE, WEIGHT_DECAY = 0.01, 1e-4
# Adam decay rates for the first and second moment estimates (beta1 and beta2).
MEAN_DECAY, SQUARE_DECAY = 0.9, 0.999


class Bags(NamedTuple):
    """A batch of bags: one ``features`` row per instance, and each bag's size (at least 1)."""

    features: np.ndarray
    sizes: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-instance values by bag."""
        return np.add.reduceat(values, lengths_to_offsets(self.sizes)[:-1], axis=0)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each bag's value for all of its instances."""
        return np.repeat(values, self.sizes, axis=0)

    def take(self, bag_indices: np.ndarray) -> "Bags":
        """Return the bags at the given indices."""
        row_indices = spans(
            lengths_to_offsets(self.sizes)[bag_indices], self.sizes[bag_indices]
        )
        return Bags(self.features[row_indices], self.sizes[bag_indices])


class Activations(NamedTuple):
    """Forward-pass outputs. ``pooled`` and ``scores`` are per bag; the rest are per instance."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class GatedAttention:
    """A bag classifier with an instance encoder, attention pooling and a logistic output layer."""

    centre: np.ndarray
    weights: dict[str, np.ndarray]

    @classmethod
    def initial(cls, feature_mean: np.ndarray, prior: float, rng: np.random.Generator):
        """Initialise a model that predicts the prior for every bag."""
        weights = {
            "encoder": rng.normal(0, 0.05, (len(feature_mean), HIDDEN_UNITS)),
            "encoder_bias": np.zeros(HIDDEN_UNITS),
            "content": rng.normal(0, 0.2, (HIDDEN_UNITS, ATTENTION_UNITS)),
            "gate": rng.normal(0, 0.2, (HIDDEN_UNITS, ATTENTION_UNITS)),
            "attention": np.zeros(ATTENTION_UNITS),
            "output": np.zeros(HIDDEN_UNITS),
            "output_bias": np.array([np.log(prior / (1 - prior))]),
        }
        return cls(feature_mean, weights)

    def forward(self, bags: Bags) -> Activations:
        """Score the bags and return all activations."""
        w = self.weights
        inputs = bags.features - self.centre
        encoded = np.maximum(inputs @ w["encoder"] + w["encoder_bias"], 0)
        content = np.tanh(encoded @ w["content"])
        gate = _sigmoid(encoded @ w["gate"])
        energy = (content * gate) @ w["attention"]
        max_energy = np.maximum.reduceat(energy, lengths_to_offsets(bags.sizes)[:-1])
        attention = np.exp(energy - bags.spread(max_energy))
        attention /= bags.spread(bags.sums(attention))
        pooled = bags.sums(attention[:, None] * encoded)
        scores = _sigmoid(pooled @ w["output"] + w["output_bias"])
        return Activations(inputs, encoded, content, gate, attention, pooled, scores)

    def gradients(self, bags: Bags, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each weight."""
        w, a = self.weights, self.forward(bags)
        d_logit = (a.scores - labels) / len(labels)
        d_pooled = bags.spread(np.outer(d_logit, w["output"]))
        d_energy = a.attention * ((a.encoded - bags.spread(a.pooled)) * d_pooled).sum(
            axis=1
        )
        d_gated = np.outer(d_energy, w["attention"])
        d_content = d_gated * a.gate * (1 - a.content**2)
        d_gate = d_gated * a.content * a.gate * (1 - a.gate)
        d_encoded = (a.encoded > 0) * (
            a.attention[:, None] * d_pooled
            + d_content @ w["content"].T
            + d_gate @ w["gate"].T
        )
        return {
            "encoder": a.inputs.T @ d_encoded,
            "encoder_bias": d_encoded.sum(axis=0),
            "content": a.encoded.T @ d_content,
            "gate": a.encoded.T @ d_gate,
            "attention": (a.content * a.gate).T @ d_energy,
            "output": a.pooled.T @ d_logit,
            "output_bias": d_logit.sum(keepdims=True),
        }


def fit(bags: Bags, labels: np.ndarray, n_steps: int, seed: int) -> GatedAttention:
    """Train with Adam on random mini-batches. If a class is missing, the model predicts the prior."""
    rng = np.random.default_rng(seed)
    feature_mean = bags.features.sum(axis=0, dtype=np.float64) / max(
        len(bags.features), 1
    )
    model = GatedAttention.initial(
        feature_mean, (labels.sum() + 1) / (len(labels) + 2), rng
    )
    if len(np.unique(labels)) < 2:
        return model
    exp_avg = dict.fromkeys(model.weights, 0.0)
    exp_avg_sq = dict.fromkeys(model.weights, 0.0)
    for step in range(1, n_steps + 1):
        bag_indices = rng.integers(len(labels), size=BAGS_PER_STEP)
        bias_correction = np.sqrt(1 - SQUARE_DECAY**step) / (1 - MEAN_DECAY**step)
        step_size = LEARNING_RATE * (1 - (step - 1) / n_steps) * bias_correction
        for name, gradient in model.gradients(
            bags.take(bag_indices), labels[bag_indices]
        ).items():
            gradient += WEIGHT_DECAY * model.weights[name]
            exp_avg[name] += (1 - MEAN_DECAY) * (gradient - exp_avg[name])
            exp_avg_sq[name] += (1 - SQUARE_DECAY) * (gradient**2 - exp_avg_sq[name])
            model.weights[name] -= (
                step_size * exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
            )
    return model
