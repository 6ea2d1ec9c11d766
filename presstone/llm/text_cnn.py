"""A convolutional classifier over hashed word embeddings (Kim, 2014), in NumPy.

Each word vector sums four rows of one embedding table: two for the word, to tolerate hash
collisions, and two for its stems, to generalize to unseen word forms. Filters over one, two and
three words are max-pooled over the whole text and fed to a logistic output unit.

Max pooling propagates gradients to very few words of a long text, so the first embedding channel is
computed from counts instead of trained: it holds the smoothed log odds of the texts using each row.
"""

import math
from collections.abc import Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from presstone.llm.fitting import Weights
from presstone.llm.words import WordSplitter, lower_alphanumeric

_NUM_EMBEDDINGS = 1 << 19
_STEM_LENGTHS = (4, 6)
_CHANNELS = 8
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 12
_PADDING = max(_KERNEL_WIDTHS) - 1
# All filters share one matrix; the mask zeroes the trailing window positions of narrower filters.
_FILTER_MASK = np.greater.outer(
    np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH),
    np.repeat(range(max(_KERNEL_WIDTHS)), _CHANNELS),
)
_PRIOR_PSEUDOCOUNT = 10
_EPOCHS = 2
_MIN_STEPS = 3_000
_LEARNING_RATES = {"filters": 0.05, "output": 0.05, "bias": 0.3, "table": 0.02}
_WORDS_PER_BATCH = 1 << 15


def compute_embedding_indices(
    splitter: WordSplitter, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's embedding indices, with padding index 0 around each text, and text offsets.

    The windows of text i start at ``offsets[i]``. Padding ensures that even empty texts have windows.
    """
    words = splitter.words(texts, _STEM_LENGTHS)
    offsets = words.bounds + _PADDING * np.arange(len(texts) + 1)
    shifts = np.repeat(_PADDING * np.arange(1, len(texts) + 1), np.diff(words.bounds))
    positions = np.arange(len(shifts)) + shifts
    features = (words.hashes, words.hashes >> 32, *words.stems)
    indices = np.zeros((len(features), offsets[-1] + _PADDING), np.int32)
    for feature_indices, hashes in zip(indices, features):
        feature_indices[positions] = np.maximum(
            hashes & np.uint64(_NUM_EMBEDDINGS - 1), 1
        )
    return indices, offsets


def predict(weights: Weights, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the probability of label 1 for each text from ``compute_embedding_indices``."""
    pooled = np.zeros((len(weights["filters"]), len(offsets) - 1), np.float32)
    for start in range(0, offsets[-1], _WORDS_PER_BATCH):
        stop = min(start + _WORDS_PER_BATCH, offsets[-1])
        embedded = _embed(weights["table"], indices[:, start : stop + _PADDING])
        text_slice = slice(
            np.searchsorted(offsets, start, "right") - 1, np.searchsorted(offsets, stop)
        )
        text_starts = np.maximum(offsets[text_slice] - start, 0)
        maxima = np.maximum.reduceat(
            weights["filters"] @ _build_sliding_windows(embedded).T, text_starts, axis=1
        )
        pooled[:, text_slice] = np.maximum(pooled[:, text_slice], maxima)
    return _sigmoid(weights["output"].astype(float) @ pooled + weights["bias"])


def train(texts: Sequence[str], labels: Sequence[int]) -> Weights:
    """Fit by stochastic gradient descent. The model predicts a constant unless both labels occur."""
    rng = np.random.default_rng(0)
    weights = _init_weights(rng)
    weights["bias"][:] = math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 2))
    if len(set(labels)) < 2:
        return weights
    splitter = WordSplitter(lower_alphanumeric)
    examples = [compute_embedding_indices(splitter, [text])[0] for text in texts]
    doc_counts = np.zeros((2, _NUM_EMBEDDINGS), np.float32)
    for indices, label in zip(examples, labels):
        doc_counts[label, indices.ravel()] += 1
    positive_rate = sum(labels) / len(labels)
    # Leave-one-out log odds exclude each example's own count, so it is treated like unseen text.
    loo_log_odds = [
        _log_odds(np.maximum(doc_counts - one_hot[:, None], 0), positive_rate)
        for one_hot in np.eye(2)
    ]
    squared_grad_sums = {
        name: np.full_like(weights[name], 0.01)
        for name in ("filters", "output", "bias")
    }
    for _ in range(max(_EPOCHS, math.ceil(_MIN_STEPS / len(examples)))):
        for example_idx in rng.permutation(len(examples)):
            indices = examples[example_idx]
            label = labels[example_idx]
            embedded = _embed(weights["table"], indices)
            embedded[:, 0] = loo_log_odds[label].take(indices).sum(axis=0)
            _apply_gradient_step(
                weights,
                squared_grad_sums,
                indices,
                _build_sliding_windows(embedded),
                label,
            )
    weights["table"][:, 0] = _log_odds(doc_counts, positive_rate)
    return weights


def _apply_gradient_step(
    weights: Weights,
    squared_grad_sums: Weights,
    indices: np.ndarray,
    windows: np.ndarray,
    label: int,
) -> None:
    """Apply one logistic loss update: plain SGD for the embeddings and Adagrad for the dense weights."""
    activations = weights["filters"] @ windows.T
    max_positions = activations.argmax(axis=1)
    pooled = np.maximum(activations[np.arange(len(max_positions)), max_positions], 0)
    error = _sigmoid(weights["output"] @ pooled + weights["bias"]) - label
    activation_grads = (error * weights["output"] * (pooled > 0))[:, None]
    embedding_grads = (activation_grads * weights["filters"]).reshape(-1, _CHANNELS)
    for feature_indices in indices[
        :, (max_positions[:, None] + np.arange(_PADDING + 1)).ravel()
    ]:
        np.subtract.at(
            weights["table"],
            feature_indices,
            _LEARNING_RATES["table"] * embedding_grads,
        )
    weights["table"][0] = 0
    gradients = {
        "filters": activation_grads * windows[max_positions] * _FILTER_MASK,
        "output": error * pooled,
    }
    for name, gradient in (gradients | {"bias": error}).items():
        squared_grad_sums[name] += gradient**2
        weights[name] -= (
            _LEARNING_RATES[name] * gradient / np.sqrt(squared_grad_sums[name])
        )


def _init_weights(rng: np.random.Generator) -> Weights:
    return {
        "table": np.zeros((_NUM_EMBEDDINGS, _CHANNELS), np.float32),
        "filters": (rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK).astype(
            np.float32
        ),
        "output": rng.uniform(0, 0.1, len(_FILTER_MASK)).astype(np.float32),
        "bias": np.zeros(1, np.float32),
    }


def _log_odds(doc_counts: np.ndarray, positive_rate: float) -> np.ndarray:
    log_odds = np.log(
        (doc_counts[1] / positive_rate + _PRIOR_PSEUDOCOUNT)
        / (doc_counts[0] / (1 - positive_rate) + _PRIOR_PSEUDOCOUNT)
    )
    log_odds[0] = 0
    return log_odds.astype(np.float32)


def _embed(embedding_table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return embedding_table.take(indices, axis=0).sum(axis=0)


def _build_sliding_windows(embedded: np.ndarray) -> np.ndarray:
    return sliding_window_view(embedded.ravel(), max(_KERNEL_WIDTHS) * _CHANNELS)[
        ::_CHANNELS
    ].copy()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
