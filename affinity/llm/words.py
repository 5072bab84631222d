"""Vectorized word splitting for a block of texts, without creating a Python object per word."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from affinity.llm.documents import to_byte_strings, flatten_texts
from affinity.llm.spans import get_parent_indices, expand_ranges

# Lookup tables that flag word bytes: either any non-whitespace byte, or letters, digits and all non-ASCII bytes.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(bytes([byte]).isalnum() or byte > 0x7F for byte in range(256))


class Words:
    """The words of a block of texts, indexed consecutively across the block.

    Word `i` is ``content[starts[i]:ends[i]]``, and text `r` has the words from ``bounds[r]`` to ``bounds[r + 1]``.
    If `lower` is set, only ASCII letters are lowercased.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes, lower: bool = False):
        content, self.byte_bounds = flatten_texts(texts)
        raw_bytes = content.tobytes()
        self.content = np.frombuffer(raw_bytes.lower(), np.uint8) if lower else content
        is_word_byte = np.frombuffer(raw_bytes.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_bounds] = False
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.content)
        )
        return (
            to_byte_strings(self.content, offsets)
            .take(np.arange(0, 2 * len(self), 2))
            .dictionary_encode()
        )

    @property
    def vocabulary(self) -> pa.BinaryArray:
        """The distinct words of the block."""
        return self._encoded.dictionary

    @cached_property
    def ids(self) -> np.ndarray:
        """The index of each word in :attr:`vocabulary`."""
        return np.asarray(self._encoded.indices, dtype=np.int64)

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of the text that contains each word."""
        return get_parent_indices(self.counts)

    def ids_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in the given `vocabulary`, or -1 if it is missing."""
        return find_vocabulary_indices(self.vocabulary, vocabulary)[self.ids]

    def vocabulary_hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, stable across blocks."""
        hash_fn = xxhash.xxh3_64_intdigest
        return np.array(
            [
                hash_fn(word, seed)
                for word in self.vocabulary.to_numpy(zero_copy_only=False)
            ],
            np.uint64,
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return the hash from :meth:`vocabulary_hashes` for each word occurrence."""
        return self.vocabulary_hashes(seed)[self.ids]

    def windows(
        self, window_size: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row index, first word index and size of every sliding window of `window_size` words.

        If `keep_short` is set, a non-empty text with fewer words yields a single window.
        """
        counts = np.maximum(
            self.counts - window_size + 1, (self.counts > 0) & keep_short
        )
        return (
            get_parent_indices(counts),
            expand_ranges(self.bounds[:-1], counts),
            np.repeat(np.minimum(self.counts, window_size), counts),
        )

    def kinds(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Group identical windows; return a representative window index per group, and each window's group id."""
        codes = np.zeros(len(starts), np.int64)
        radix = len(self.vocabulary) + 1
        for offset in range(sizes.max(initial=0)):
            if codes.max() >= 2**62 // radix:
                codes = np.unique(codes, return_inverse=True)[1]
            codes = codes * radix + (
                self.ids.take(starts + offset, mode="clip") + 1
            ) * (offset < sizes)
        distinct_codes, group_ids = np.unique(codes, return_inverse=True)
        representatives = np.empty(len(distinct_codes), np.int64)
        representatives[group_ids] = np.arange(len(group_ids))
        return representatives, group_ids


def find_vocabulary_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in `vocabulary`, or -1 if it is missing."""
    return np.asarray(pc.index_in(words, vocabulary).fill_null(-1), dtype=np.int64)


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct pairs from two parallel arrays of small non-negative integers."""
    pairs = np.sort(first << 32 | second)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF
