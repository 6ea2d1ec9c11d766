"""Text tokenization with a pretrained byte-level BPE vocabulary."""

import base64
import itertools
import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from presstone.llm.batches import lengths_to_offsets

# Pre-tokenization regex that GPT-2 style tokenizers apply before BPE merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging is quadratic in the length of an unbroken run, so longer runs are encoded in chunks.
_MAX_RUN_LENGTH = 16_384


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to BPE rank. The next unused ID is the end-of-document token."""

    ranks: dict[bytes, int]

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> "Vocabulary":
        """Load a rank file from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], name)
            .read_bytes()
            .splitlines()
        )
        pairs = (line.partition(b" ") for line in lines if line)
        return cls({base64.b64decode(token): int(rank) for token, _, rank in pairs})

    @property
    def end_id(self) -> int:
        """The end-of-document token ID, also used for padding."""
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        """The dtype used to store token IDs."""
        return select_uint_dtype(self.end_id)

    def encoding(self) -> tiktoken.Encoding:
        """Build a tiktoken encoding that treats special token strings as ordinary text."""
        return tiktoken.Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


def select_uint_dtype(max_value: int) -> np.dtype:
    """Return little-endian uint16 if it can hold ``max_value``, otherwise little-endian uint32."""
    return np.dtype("<u2" if max_value < 1 << 16 else "<u4")


class Encoder:
    """Batch tokenizer that encodes each distinct word only once per batch."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = vocabulary.encoding()
        self._end_id = vocabulary.end_id
        self._dtype = vocabulary.dtype

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token IDs of each UTF-8 text, with the end-of-document ID appended."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        # The regex always splits between a visible character and a space, so splitting there
        # does not change the tokens.
        byte_values = np.frombuffer(data, np.uint8)
        is_visible = (byte_values > 0x20) & (byte_values < 0x7F)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-2] = (byte_values[1:-1] == 0x20) & (
            is_visible[:-2] | is_visible[2:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_offsets) - 1, buffers
        ).dictionary_encode()
        encoded = self._encode_each(words.dictionary.to_pylist()).take(words.indices)
        end_offsets = encoded.offsets.to_numpy()[
            np.searchsorted(word_offsets, text_offsets[1:])
        ]
        ids = np.insert(pc.list_flatten(encoded).to_numpy(), end_offsets, self._end_id)
        return np.split(ids, (end_offsets + np.arange(1, len(end_offsets) + 1))[:-1])

    def _encode_each(self, words: list[bytes]) -> pa.Array:
        lengths = []

        def encode_word(word: bytes) -> list[int]:
            text = word.decode("utf-8", "replace")
            ids = self._encoding.encode_ordinary(text[:_MAX_RUN_LENGTH])
            for start in range(_MAX_RUN_LENGTH, len(text), _MAX_RUN_LENGTH):
                ids += self._encoding.encode_ordinary(
                    text[start : start + _MAX_RUN_LENGTH]
                )
            lengths.append(len(ids))
            return ids

        ids = np.fromiter(
            itertools.chain.from_iterable(map(encode_word, words)), self._dtype
        )
        return pa.LargeListArray.from_arrays(lengths_to_offsets(lengths), ids)
