"""Test vectorized word hashing and rebatching against plain Python."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from presstone.llm.batches import iter_text_chunks, rebatch_by_key
from presstone.llm.words import WordSplitter, as_written, lower_alphanumeric

SPLITTER = WordSplitter(as_written)


@settings(deadline=None)
@given(
    st.lists(st.text("ab\x00É \n\xa0\U0001f600", max_size=12), min_size=1, max_size=8)
)
def test_hashes_match_iff_words_are_equal(texts):
    tokenized = SPLITTER.words(texts, stem_lengths=[2])
    words = [word for text in texts for word in text.split()]
    assert np.diff(tokenized.bounds).tolist() == [len(text.split()) for text in texts]
    pairs = {
        *zip(words, tokenized.hashes),
        *zip((word[:2] for word in words), tokenized.stems[0]),
    }
    assert len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))


def test_ignores_case_and_splits_on_punctuation_and_invalid_utf8():
    # Synthetic input: the second text deliberately contains an invalid UTF-8 byte.
    [(_, texts)] = iter_text_chunks(
        pa.array(["«Été» 42!".encode(), "été".encode() + b"\xff42"])
    )
    hashes = WordSplitter(lower_alphanumeric).words(texts).hashes.tolist()
    assert len(hashes) == 4 and hashes[:2] == hashes[2:]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_no_group_spans_two_batches(keys, size):
    keys.sort()
    batches = (
        pa.record_batch({"key": keys[n : n + size]}) for n in range(0, len(keys), size)
    )
    rebatched = [batch["key"].to_pylist() for batch in rebatch_by_key(batches, "key")]
    assert sum(rebatched, []) == keys and sum(
        len(set(batch_keys)) for batch_keys in rebatched
    ) == len(set(keys))
