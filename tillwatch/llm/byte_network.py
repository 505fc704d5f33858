"""A small byte-level convolutional neural network in NumPy.

Each byte in a window is embedded, the embeddings are convolved with filters of several widths, each filter's
output is max-pooled, and a softmax layer produces class probabilities.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillwatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_BYTES = 128
EMBEDDING_SIZE = 8
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
MAX_FILTER_WIDTH = max(FILTER_WIDTHS)

WINDOWS_PER_MATMUL = 16
TRAINING_BATCH_SIZE = 48
LEARNING_RATE = 0.02
WEIGHT_DECAY = 0.02
# Fraction of training windows that are truncated, so the network is not overconfident on short inputs.
TRUNCATION_RATE = 0.3

# Filters are padded to the maximum width so that one matmul applies them all; this mask zeroes the padding taps.
_FILTER_MASK = np.repeat(np.arange(MAX_FILTER_WIDTH), EMBEDDING_SIZE)[
    :, None
] < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


def split_into_windows(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as zero-padded, ASCII-lowercased windows of `WINDOW_BYTES`, and the window count per text."""
    counts = [max(-(-len(text) // WINDOW_BYTES), 1) for text in texts]
    padded = b"".join(
        text.ljust(count * WINDOW_BYTES, b"\0")
        for text, count in zip(texts, counts, strict=True)
    )
    return np.frombuffer(padded.lower(), np.uint8).reshape(-1, WINDOW_BYTES), np.array(
        counts, np.int64
    )


@dataclass(frozen=True)
class ByteNetwork:
    """A byte-level CNN classifier with float32 weights."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def untrained(cls, n_classes: int, rng: np.random.Generator) -> "ByteNetwork":
        n_taps, n_filters = _FILTER_MASK.shape
        weights = (
            rng.normal(0, 0.5, (256, EMBEDDING_SIZE)),
            rng.normal(0, 1, (n_taps, n_filters))
            * _FILTER_MASK
            / np.sqrt(_FILTER_MASK.sum(axis=0)),
            np.zeros(n_filters),
            rng.normal(0, n_filters**-0.5, (n_filters, n_classes)),
            np.zeros(n_classes),
        )
        return cls(*(param.astype(np.float32) for param in weights))

    @property
    def weights(self) -> list[np.ndarray]:
        return list(vars(self).values())

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return one row of class probabilities per window."""
        batches = (
            windows[start : start + WINDOWS_PER_MATMUL]
            for start in range(0, len(windows), WINDOWS_PER_MATMUL)
        )
        pooled = np.concatenate(
            [self._responses(_extract_patches(batch)).max(axis=0) for batch in batches]
        )
        return self._classify(pooled)[1]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean cross-entropy loss with respect to each entry of `weights`."""
        patches = _extract_patches(windows)
        feature_maps = self._responses(patches)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.class_weights.T) * (hidden > 0)

        # Max pooling backpropagates only through the argmax patch of each window and filter.
        argmax_patches = patches[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.embeddings[argmax_patches].reshape(*grad_pooled.shape, -1)
        grad_inputs = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, EMBEDDING_SIZE
        )
        return [
            np.column_stack(
                [
                    np.bincount(argmax_patches.ravel(), column, 256)
                    for column in grad_inputs.T
                ]
            ),
            np.einsum("wft,wf->tf", inputs, grad_pooled) * _FILTER_MASK,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _responses(self, patches: np.ndarray) -> np.ndarray:
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return (inputs @ self.filters).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        logits = hidden @ self.class_weights + self.class_biases
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train_network(
    windows: np.ndarray, labels: np.ndarray, priors: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train with Adam on class-balanced mini-batches, then adjust the output biases to the true class `priors`."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(len(priors), rng)
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels),
        (steps, TRAINING_BATCH_SIZE),
        p=sample_weights / sample_weights.sum(),
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network.weights] for _ in range(2)
    )

    for step, batch in enumerate(batches, 1):
        is_truncated = rng.random(len(batch)) < TRUNCATION_RATE
        lengths = np.where(
            is_truncated, rng.integers(3, WINDOW_BYTES // 2, len(batch)), WINDOW_BYTES
        )
        gradients = network.gradients(
            windows[batch] * (np.arange(WINDOW_BYTES) < lengths[:, None]), labels[batch]
        )
        learning_rate = LEARNING_RATE * min(1.0, 2 * (1 - (step - 1) / steps))
        for weights, gradient, m, v in zip(
            network.weights, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            weights -= learning_rate * (update + WEIGHT_DECAY * weights)

    network.class_biases[:] += np.log(priors)
    return network


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return the `MAX_FILTER_WIDTH` bytes starting at each position, position-major so that pooling is contiguous."""
    padded = np.zeros((WINDOW_BYTES + MAX_FILTER_WIDTH - 1, len(windows)), np.intp)
    padded[:WINDOW_BYTES] = windows.T
    return sliding_window_view(padded, MAX_FILTER_WIDTH, axis=0)
