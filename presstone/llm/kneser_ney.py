"""An interpolated, modified Kneser-Ney trigram model (Chen and Goodman, 1999) with sharded counts.

Text is tokenized on whitespace. Words are hashed into 2**21 buckets, so no word is out of
vocabulary, a trigram fits in 63 bits, and per-word statistics have a fixed size and are broadcast.
Bigram and trigram counts grow with the corpus, so they are sharded by the hash of a word pair.

A text is scored by routing each of its trigrams (a, b, c) to the shard of (a, b). The trigram's
score is log P(b | a) plus the log of the factor by which ``a`` changes P(c | b). These scores sum
to the log probability of the text, so scoring needs only a single join.
"""

import functools
import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, octet_length

from presstone.llm import parcels
from presstone.llm.batches import lengths_to_offsets, find_run_offsets, iter_text_chunks
from presstone.llm.corpus import row_key, text_bytes
from presstone.llm.words import WordSplitter, as_written, mix64
from presstone.sources.scratch import stage_and_release

_WORD_HASH_BITS = 21
NUM_WORD_BUCKETS = 1 << _WORD_HASH_BITS
_WORD_MASK = NUM_WORD_BUCKETS - 1
_PAIR_MASK = NUM_WORD_BUCKETS**2 - 1
_START, _END = 0, 1
# Discounts for counts of 0, 1, 2 and 3+, used when the corpus is too small to estimate them.
_FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
# Kinds of serialized block. A scoring task receives them in this order.
_BIGRAMS, _TRIGRAMS, _REQUESTS = range(3)
_MIN_SHARDS = 64
_TEXT_BYTES_PER_SHARD = 6_000_000
_TRIGRAMS_PER_BLOCK = 1_000_000
# Scores are summed as fixed-point integers, so the total does not depend on task order.
_UNITS_PER_NAT = 1 << 16


@dataclass(frozen=True)
class TrigramModel:
    """Staged blocks of n-gram counts, split into ``shards`` shards, and per-word statistics."""

    counts: DataFrame
    shards: int
    word_figures: Broadcast


def train(training_df: DataFrame) -> TrigramModel:
    """Train a model on the ``text`` of every row. An empty input gives a uniform model."""
    texts = training_df.select(
        lit(0).cast("long").alias("key"), text_bytes().alias("text")
    )
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = max(_MIN_SHARDS, math.ceil(total_bytes / _TEXT_BYTES_PER_SHARD))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams, _ in _iter_trigram_blocks(
            batches, lambda trigrams: _extract_middle_word(trigrams) != _END
        ):
            trigrams, counts = np.unique(trigrams, return_counts=True)
            yield parcels.serialize_by_address(
                _hash_to_shard(trigrams & _PAIR_MASK, num_shards),
                _TRIGRAMS,
                trigrams,
                counts,
            )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Trigrams are first grouped by their last two words to get that pair's continuation count.
        for _, blocks in _group_blocks_by_address(batches):
            trigrams, counts = _merge_counts(columns for _, columns in blocks)
            pairs, pair_indices, continuations = np.unique(
                trigrams & _PAIR_MASK, return_inverse=True, return_counts=True
            )
            yield parcels.serialize_by_address(
                _hash_to_shard(pairs, num_shards), _BIGRAMS, pairs, continuations
            )
            shard_ids = _hash_to_shard(trigrams >> _WORD_HASH_BITS, num_shards)
            yield parcels.serialize_by_address(
                shard_ids, _TRIGRAMS, trigrams, counts, continuations[pair_indices]
            )

    partitioned = _repartition_by_address(
        texts.mapInArrow(count_partition, parcels.SCHEMA), num_shards
    )
    counts = stage_and_release(
        partitioned.mapInArrow(merge_partial_counts, parcels.SCHEMA)
    )
    word_stats = training_df.sparkSession.sparkContext.broadcast(
        _compute_word_stats(counts)
    )
    return TrigramModel(counts, num_shards, word_stats)


def compute_log_perplexities(
    documents: DataFrame,
    model: TrigramModel,
    passes: int = 6,
    task_trigrams: int = 8_000_000,
) -> DataFrame:
    """Return each ``row_key``, as ``key``, with its mean surprisal in nats, end token included.

    The shards are joined in several ``passes``. Each pass rereads the texts, but shuffles only its
    own trigrams and then releases them, which keeps scratch usage below the size of the texts. A
    skewed shard with more than ``task_trigrams`` lookups, such as that of a very common pair, is
    replicated across several tasks. Neither setting changes the result.
    """
    texts = documents.select(row_key().alias("key"), text_bytes().alias("text"))
    replicas = -(-_count_requests_per_shard(texts, model.shards) // task_trigrams)
    pass_ids = np.arange(model.shards) * passes // model.shards
    sums = [
        _compute_surprisals(texts, model, replicas * (pass_ids == pass_id))
        for pass_id in range(passes)
    ]
    mean = F.sum("surprise") / F.sum("predicted") / _UNITS_PER_NAT
    return (
        functools.reduce(DataFrame.union, sums)
        .groupBy("key")
        .agg(mean.alias("log_perplexity"))
    )


def discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from how many n-grams occur 1 to 4 times."""
    freqs = np.asarray(counts_of_counts, float)
    counts = np.arange(1, 4)
    if freqs.all():
        estimates = (
            counts
            - (counts + 1)
            * freqs[0]
            / (freqs[0] + 2 * freqs[1])
            * freqs[1:]
            / freqs[:-1]
        )
        if (estimates > 0).all():
            return np.append(0.0, estimates)
    return np.array(_FALLBACK_DISCOUNTS)


class _ModelShard:
    """Score lookup tables for one shard's word pairs and the trigrams that start with them."""

    def __init__(
        self, bigrams: list, trigrams: list, word_stats: dict[str, np.ndarray]
    ) -> None:
        self._figures = word_stats
        self._pairs, self._continuations = _concat_and_sort(bigrams, 2)
        self._trigrams, counts, continuations = _concat_and_sort(trigrams, 3)
        offsets = find_run_offsets(self._trigrams >> _WORD_HASH_BITS)
        self._contexts = self._trigrams[offsets[:-1]] >> _WORD_HASH_BITS
        applied_discounts = word_stats["trigram_discounts"].take(counts, mode="clip")
        backoff_mass = np.add.reduceat(applied_discounts, offsets[:-1])
        self._backoffs = np.log(backoff_mass / np.add.reduceat(counts, offsets[:-1]))
        bigram_probs = self._bigram_probability(
            self._trigrams & _PAIR_MASK, continuations
        )
        self._gains = np.log1p(
            (counts - applied_discounts)
            / (np.repeat(backoff_mass, np.diff(offsets)) * bigram_probs)
        )

    def log_charges(self, trigrams: np.ndarray) -> np.ndarray:
        distinct, inverse = np.unique(trigrams, return_inverse=True)
        offsets = find_run_offsets(distinct >> _WORD_HASH_BITS)
        pairs = distinct[offsets[:-1]] >> _WORD_HASH_BITS
        continuations = _lookup_sorted(self._pairs, self._continuations, pairs)
        is_predicted = (pairs & _WORD_MASK) != _START
        pair_scores = (
            np.log(self._bigram_probability(pairs, continuations)) * is_predicted
        )
        pair_scores += _lookup_sorted(self._contexts, self._backoffs, pairs)
        gains = _lookup_sorted(self._trigrams, self._gains, distinct)
        return (np.repeat(pair_scores, np.diff(offsets)) + gains)[inverse]

    def _bigram_probability(
        self, pairs: np.ndarray, continuations: np.ndarray
    ) -> np.ndarray:
        contexts = pairs >> _WORD_HASH_BITS
        word_stats = self._figures
        discounted = continuations - word_stats["bigram_discounts"].take(
            continuations, mode="clip"
        )
        backoff = (
            word_stats["freed"][contexts] * word_stats["unigrams"][pairs & _WORD_MASK]
        )
        return (discounted + backoff) / word_stats["totals"][contexts]


def _compute_surprisals(
    texts: DataFrame, model: TrigramModel, replicas: np.ndarray
) -> DataFrame:
    """Sum surprisals per key over shards with ``replicas``. Each replica has its own address."""
    num_shards = model.shards
    word_stats = model.word_figures
    replica_offsets = lengths_to_offsets(replicas)

    def is_in_pass(trigrams: np.ndarray) -> np.ndarray:
        return replicas[_hash_to_shard(trigrams >> _WORD_HASH_BITS, num_shards)] > 0

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for trigrams, keys in _iter_trigram_blocks(batches, is_in_pass):
            shard_ids = _hash_to_shard(trigrams >> _WORD_HASH_BITS, num_shards)
            addresses, payloads = [], []
            for address, rows in parcels.group_indices_by_address(
                replica_offsets[shard_ids] + keys % replicas[shard_ids]
            ):
                offsets = find_run_offsets(keys[rows])
                addresses.append(address)
                payloads.append(
                    parcels.serialize_columns(
                        [offsets, keys[rows[offsets[:-1]]], trigrams[rows]]
                    )
                )
            yield parcels.build_record_batch(addresses, _REQUESTS, payloads)

    def score_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, blocks in _group_blocks_by_address(batches):
            counts = {_BIGRAMS: [], _TRIGRAMS: []}
            shard = None
            for kind, columns in blocks:
                if kind != _REQUESTS:
                    counts[kind].append(columns)
                    continue
                shard = shard or _ModelShard(
                    counts.pop(_BIGRAMS), counts.pop(_TRIGRAMS), word_stats.value
                )
                offsets, keys, trigrams = columns
                surprisals = np.rint(
                    -shard.log_charges(trigrams) * _UNITS_PER_NAT
                ).astype(np.int64)
                metrics = {
                    "surprise": surprisals,
                    "predicted": _extract_middle_word(trigrams) != _END,
                }
                sums = {
                    name: np.add.reduceat(values, offsets[:-1])
                    for name, values in metrics.items()
                }
                yield pa.record_batch({"key": keys, **sums})

    @arrow_udf("array<int>")
    def get_replica_addresses(shard_ids: pa.Array) -> pa.Array:
        ranges = [
            range(replica_offsets[i], replica_offsets[i + 1])
            for i in shard_ids.to_numpy()
        ]
        return pa.array(map(list, ranges), pa.list_(pa.int32()))

    active_shards = np.flatnonzero(replicas).tolist() or [0]
    counts = model.counts.filter(
        col("address").between(active_shards[0], active_shards[-1])
    )
    replicated = counts.withColumn("address", explode(get_replica_addresses("address")))
    joined = _repartition_by_address(
        replicated.union(texts.mapInArrow(build_requests, parcels.SCHEMA)),
        int(replica_offsets[-1]),
    )
    scores = joined.mapInArrow(
        score_requests, "key long, surprise long, predicted long"
    )
    sums = (F.sum(name).alias(name) for name in ("surprise", "predicted"))
    return stage_and_release(scores.groupBy("key").agg(*sums))


def _compute_word_stats(counts: DataFrame) -> dict[str, np.ndarray]:
    """Compute the discounts, and each word bucket's unigram probability and context totals."""

    def build_histogram(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histogram = np.zeros((2, 6), np.int64)
        for _, kind, (_, ngram_counts, *_) in _deserialize_blocks(batches):
            histogram[kind] += np.bincount(np.minimum(ngram_counts, 5), minlength=6)
        yield pa.record_batch(
            {"place": np.arange(histogram.size), "ngrams": histogram.ravel()}
        )

    bin_totals = (
        counts.mapInArrow(build_histogram, "place long, ngrams long")
        .groupBy("place")
        .sum("ngrams")
    )
    histogram = np.zeros((2, 6))
    for bin_index, num_ngrams in bin_totals.collect():
        histogram.flat[bin_index] = num_ngrams
    bigram_discounts, trigram_discounts = map(discounts, histogram[:, 1:5])

    def aggregate_by_word(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, NUM_WORD_BUCKETS))
        for _, _, (pairs, continuations) in _deserialize_blocks(batches):
            np.add.at(sums[0], pairs >> _WORD_HASH_BITS, continuations.astype(float))
            np.add.at(
                sums[1],
                pairs >> _WORD_HASH_BITS,
                bigram_discounts.take(continuations, mode="clip"),
            )
            np.add.at(sums[2], pairs & _WORD_MASK, 1.0)
        words = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [words.astype(np.int32), *sums[:, words]], ["word", *stat_names]
        )

    stat_names = ("totals", "freed", "preceders")
    words = (
        counts.filter(col("kind") == _BIGRAMS)
        .mapInArrow(
            aggregate_by_word, "word int, totals double, freed double, preceders double"
        )
        .groupBy("word")
        .agg(*(F.sum(name).cast("float").alias(name) for name in stat_names))
    )
    table = stage_and_release(words).toArrow()
    # A word never seen as a context backs off entirely to the unigram distribution.
    word_stats = {
        name: np.full(NUM_WORD_BUCKETS, name != "preceders", np.float32)
        for name in stat_names
    }
    for name in stat_names:
        word_stats[name][table["word"].to_numpy()] = table[name].to_numpy()
    word_stats["unigrams"] = _compute_unigram_probabilities(
        word_stats.pop("preceders").astype(np.int32)
    )
    return word_stats | {
        "bigram_discounts": bigram_discounts,
        "trigram_discounts": trigram_discounts,
    }


def _compute_unigram_probabilities(continuations: np.ndarray) -> np.ndarray:
    if not continuations.any():
        return np.full(NUM_WORD_BUCKETS, 1 / NUM_WORD_BUCKETS, np.float32)
    applied_discounts = discounts(np.bincount(continuations, minlength=5)[1:5]).take(
        continuations, mode="clip"
    )
    return (
        (continuations - applied_discounts + applied_discounts.sum() / NUM_WORD_BUCKETS)
        / continuations.sum()
    ).astype(np.float32)


def _count_requests_per_shard(texts: DataFrame, num_shards: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        requests = np.zeros(num_shards, np.int64)
        for trigrams, _ in _trigrams(batches):
            np.add.at(
                requests, _hash_to_shard(trigrams >> _WORD_HASH_BITS, num_shards), 1
            )
        active_shards = np.flatnonzero(requests)
        yield pa.record_batch(
            {"shard": active_shards, "requests": requests[active_shards]}
        )

    partial_counts = texts.mapInArrow(count_partition, "shard long, requests long")
    table = (
        partial_counts.groupBy("shard")
        .agg(F.sum("requests").alias("requests"))
        .toArrow()
    )
    requests = np.zeros(num_shards, np.int64)
    requests[table["shard"].to_numpy()] = table["requests"].to_numpy()
    return requests


def _trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the trigrams of each chunk of texts, along with the key of each trigram's text.

    Each text is padded with two start tokens and an end token. Its last trigram has the end token
    in the middle; it predicts nothing and only contributes the score of the final pair.
    """
    splitter = WordSplitter(as_written)
    for batch in batches:
        keys = batch["key"].to_numpy()
        for rows, texts in iter_text_chunks(batch["text"]):
            words = splitter.words(texts)
            lengths = np.diff(words.bounds)
            ends = lengths_to_offsets(lengths + 3)[1:] - 1
            tokens = np.full(ends[-1] + 3, _START, np.int64)
            padding_offsets = np.repeat(3 * np.arange(len(texts)) + 2, lengths)
            positions = np.arange(len(words.hashes)) + padding_offsets
            tokens[positions], tokens[ends] = (
                np.maximum(words.hashes >> (64 - _WORD_HASH_BITS), _END + 1),
                _END,
            )
            trigrams = (
                (tokens[:-2] << 2 * _WORD_HASH_BITS)
                | (tokens[1:-1] << _WORD_HASH_BITS)
                | tokens[2:]
            )
            yield np.delete(trigrams, ends), np.repeat(keys[rows], lengths + 2)


def _iter_trigram_blocks(
    batches: Iterator[pa.RecordBatch], predicate: Callable[[np.ndarray], np.ndarray]
) -> Iterator[np.ndarray]:
    """Yield matching trigrams and their keys as two-row blocks of about a million columns."""
    buffer, size = [], 0
    for trigrams, keys in _trigrams(batches):
        selected = np.flatnonzero(predicate(trigrams))
        buffer.append(np.stack([trigrams[selected], keys[selected]]))
        size += len(selected)
        if size >= _TRIGRAMS_PER_BLOCK:
            yield np.concatenate(buffer, axis=1)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer, axis=1)


def _extract_middle_word(trigrams: np.ndarray) -> np.ndarray:
    return (trigrams >> _WORD_HASH_BITS) & _WORD_MASK


def _hash_to_shard(pairs: np.ndarray, num_shards: int) -> np.ndarray:
    return (((mix64(pairs.view(np.uint64)) >> 32) * np.uint64(num_shards)) >> 32).view(
        np.int64
    )


def _repartition_by_address(blocks: DataFrame, num_addresses: int) -> DataFrame:
    """Repartition blocks into one partition per address, sorted by kind."""
    partitioned = blocks.repartitionById(max(num_addresses, 1), "address")
    return partitioned.sortWithinPartitions("address", "kind")


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    for batch in batches:
        for address, kind, payload in zip(*batch.columns):
            yield address.as_py(), kind.as_py(), parcels.deserialize_columns(
                payload.as_py()
            )


def _group_blocks_by_address(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    for address, blocks in itertools.groupby(
        _deserialize_blocks(batches), lambda block: block[0]
    ):
        yield address, (block[1:] for block in blocks)


def _merge_counts(partial_counts: Iterable[list[np.ndarray]]) -> list[np.ndarray]:
    """Sum partial counts by key, merging incrementally to keep memory close to the result size."""

    def sum_by_key(buffer: list) -> list[np.ndarray]:
        keys, counts = _concat_and_sort(buffer, 2)
        starts = find_run_offsets(keys)[:-1]
        return [keys[starts], np.add.reduceat(counts, starts)]

    buffer, size = [], 0
    for columns in partial_counts:
        buffer.append(columns)
        size += len(columns[0])
        if size >= _TRIGRAMS_PER_BLOCK:
            buffer, size = [sum_by_key(buffer)], 0
    return sum_by_key(buffer)


def _concat_and_sort(blocks: list[list[np.ndarray]], num_columns: int) -> np.ndarray:
    columns = np.concatenate([np.zeros((num_columns, 0), np.int64), *blocks], axis=1)
    return columns.take(np.argsort(columns[0]), axis=1)


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key in a sorted table, returning 0 for missing keys."""
    if not len(keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.searchsorted(keys, query_keys)
    return values.take(indices, mode="clip") * (
        keys.take(indices, mode="clip") == query_keys
    )
