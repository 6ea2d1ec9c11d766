"""A linear softmax classifier over averaged, hashed subword embeddings (Joulin et al., 2017), in NumPy.

Subwords are the character n-grams of length 1 to 4 in a word padded with boundary markers.
"""

from collections.abc import Sequence

import numpy as np

from presstone.llm.fitting import Weights
from presstone.llm.words import WordSplitter, lower_letter

_TABLE_BITS = 18
_EMBEDDING_DIM = 16
_MAX_SUBWORD_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_STEPS_PER_TEXT = 8
_MIN_STEPS = 8_000
_INITIAL_LEARNING_RATE = 1.0
_SNIPPET_LENGTHS = (16, 32, 64, 128, 256)
_HOLDOUT_MODULUS = 10
_TEMPERATURES = np.geomspace(0.25, 8, 21)
_CHARACTERS_PER_BATCH = 4_096


def compute_embedding_indices(
    splitter: WordSplitter, texts: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return embedding indices for subwords starting at each character (0 if none), and text offsets."""
    char_codes, offsets = splitter.characters(texts)
    num_chars = len(char_codes)
    char_codes = np.concatenate([char_codes, np.zeros(_MAX_SUBWORD_LENGTH, np.uint32)])
    is_letter = char_codes != 0
    indices = np.empty((num_chars, _MAX_SUBWORD_LENGTH), np.int32)
    hashes = np.ones(num_chars, np.uint32)
    is_subword = is_letter[:num_chars]
    for last_pos in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + char_codes[last_pos : last_pos + num_chars]
        ) * _HASH_MULTIPLIER
        if last_pos == 1:
            is_subword = is_subword | is_letter[1 : 1 + num_chars]
        elif last_pos > 1:
            is_subword = is_subword & is_letter[last_pos - 1 : last_pos - 1 + num_chars]
        indices[:, last_pos] = np.maximum(hashes >> (32 - _TABLE_BITS), 1) * is_subword
    return indices, offsets


def predict(weights: Weights, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return probabilities over ``weights["labels"]`` for each text from ``compute_embedding_indices``."""
    text_embeddings = [
        _mean_pool(weights["table"], indices[start:stop])
        for start, stop in zip(offsets, offsets[1:])
    ]
    return _softmax(np.array(text_embeddings, float) @ weights["output"])


def train(texts: Sequence[str], labels: Sequence[str]) -> Weights:
    """Fit by stochastic gradient descent, then calibrate the softmax temperature on held-out texts.

    Each step trains on a random snippet, with labels sampled uniformly. This lets the model handle
    short texts and avoids bias toward labels with more examples.
    """
    class_names, class_ids = np.unique(np.array(labels, str), return_inverse=True)
    rng = np.random.default_rng(0)
    embedding_table = np.zeros((1 << _TABLE_BITS, _EMBEDDING_DIM), np.float32)
    output_weights = rng.normal(0, 0.5, (_EMBEDDING_DIM, len(class_names))).astype(
        np.float32
    )
    class_groups = [
        np.flatnonzero(class_ids == class_id) for class_id in range(len(class_names))
    ]
    train_groups = [group[len(group) // _HOLDOUT_MODULUS :] for group in class_groups]
    holdout_indices = [
        text_idx
        for group in class_groups
        for text_idx in group[: len(group) // _HOLDOUT_MODULUS]
    ]
    num_steps = max(_MIN_STEPS, _STEPS_PER_TEXT * len(texts)) if texts else 0
    sampled_indices = [
        text_idx
        for group in train_groups
        for text_idx in rng.choice(group, num_steps // len(class_names))
    ]
    rng.shuffle(sampled_indices)
    for step, (text_idx, indices) in enumerate(
        _sample_snippets(texts, sampled_indices, rng)
    ):
        learning_rate = _INITIAL_LEARNING_RATE * (1 - step / num_steps)
        unique_indices, counts = np.unique(indices[indices > 0], return_counts=True)
        frequencies = (counts / counts.sum()).astype(np.float32)
        mean_embedding = frequencies @ embedding_table[unique_indices]
        error = _softmax(mean_embedding @ output_weights)
        error[class_ids[text_idx]] -= 1
        embedding_table[unique_indices] -= learning_rate * np.outer(
            frequencies, output_weights @ error
        )
        output_weights -= learning_rate * np.outer(mean_embedding, error)
    if holdout_indices:
        text_embeddings = [
            _mean_pool(embedding_table, indices)
            for _, indices in _sample_snippets(texts, holdout_indices, rng)
        ]
        output_weights /= _calibrate_temperature(
            np.array(text_embeddings, float) @ output_weights,
            class_ids[holdout_indices],
        )
    return {"table": embedding_table, "output": output_weights, "labels": class_names}


def _sample_snippets(
    texts: Sequence[str], text_indices: Sequence[int], rng: np.random.Generator
):
    """Yield each text index with the embedding indices of a random snippet of that text."""
    splitter = WordSplitter(lower_letter)
    for batch_start in range(0, len(text_indices), 1_000):
        batch = text_indices[batch_start : batch_start + 1_000]
        lengths = rng.choice(_SNIPPET_LENGTHS, len(batch))
        starts = rng.integers(
            np.maximum([len(texts[i]) for i in batch] - lengths, 0) + 1
        )
        snippets = [
            texts[i][start : start + length]
            for i, start, length in zip(batch, starts, lengths)
        ]
        indices, offsets = compute_embedding_indices(splitter, snippets)
        yield from zip(batch, np.split(indices, offsets[1:-1]))


def _calibrate_temperature(logits: np.ndarray, class_ids: np.ndarray) -> float:
    def negative_log_likelihood(temperature: float) -> float:
        true_class_probs = _softmax(logits / temperature)[
            np.arange(len(class_ids)), class_ids
        ]
        return -np.log(true_class_probs + 1e-12).sum()

    return min(_TEMPERATURES, key=negative_log_likelihood)


def _mean_pool(embedding_table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    total = np.zeros(_EMBEDDING_DIM)
    for start in range(0, len(indices), _CHARACTERS_PER_BATCH):
        embedded = embedding_table.take(
            indices[start : start + _CHARACTERS_PER_BATCH].ravel(), axis=0
        )
        total += np.ones(len(embedded), np.float32) @ embedded
    return total / max(np.count_nonzero(indices), 1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
