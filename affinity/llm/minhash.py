"""b-bit MinHash over word shingles (Li and König, 2010) for sketching texts and linking near duplicates in a tile."""

from fractions import Fraction

import numpy as np
import pyarrow as pa

from affinity.functions.arrays import matrix_to_list_array
from affinity.llm.binomial import binomial_cdf
from affinity.llm.documents import (
    DOC_KEY,
    group_by_row,
    to_byte_strings,
    to_struct_array,
    flatten_texts,
)
from affinity.llm.fingerprints import RollingHash, mix64
from affinity.llm.spans import sizes_to_offsets
from affinity.llm.words import NON_SPACE, Words, distinct_pairs

SKETCH_SCHEMA = "n_shingles bigint, signature binary, bands array<bigint>"


class MinHash:
    """MinHash over shingles of `shingle` words, keeping the low `bits` bits of each of `hashes` minimum hash values.

    The LSH band width and the minimum estimate for exact verification are chosen so that a pair exactly at
    `threshold` is missed with probability at most `false_negative_rate`. The rate is far lower for more similar pairs.
    """

    def __init__(
        self,
        shingle: int = 5,
        threshold: float = 0.8,
        bits: int = 4,
        hashes: int = 192,
        false_negative_rate: float = 1e-6,
    ):
        if shingle < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingle must be positive, and threshold above 0 and at most 1"
            )
        if not 1 <= bits <= 16 or hashes % 64:
            raise ValueError("bits must be from 1 to 16, and hashes a multiple of 64")
        self.shingle = shingle
        self.bits = bits
        self.hashes = hashes
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        widths = [
            width
            for width in range(1, hashes + 1)
            if (1 - threshold**width) ** (hashes // width) <= false_negative_rate / 2
        ]
        if not widths:
            raise ValueError("this threshold needs more hashes")
        self.band_width = max(widths)
        match_prob = threshold + (1 - threshold) / 2**bits
        min_matches = next(
            matches
            for matches in range(hashes + 1)
            if binomial_cdf(matches, hashes, match_prob) > false_negative_rate / 2
        )
        self.least_estimate = self._corrected(min_matches)

    def _corrected(self, matches: np.ndarray | int) -> np.ndarray | float:
        collision_prob = 0.5**self.bits
        return (matches / self.hashes - collision_prob) / (1 - collision_prob)

    def _hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = Words(texts, NON_SPACE, lower=True)
        rows, starts, sizes = words.windows(self.shingle, keep_short=True)
        unique_indices, shingle_ids = words.kinds(starts, sizes)
        rows, shingle_ids = distinct_pairs(rows, shingle_ids)
        return (
            rows,
            mix64(
                RollingHash(words.hashes()).of(
                    starts[unique_indices], sizes[unique_indices]
                )
            )[shingle_ids],
        )

    def shingles(self, texts: pa.Array) -> pa.Array:
        """Return the hashes of each text's distinct shingles."""
        rows, shingle_hashes = self._hashed_sets(texts)
        return group_by_row(rows, shingle_hashes.view(np.int64), len(texts))

    def sketch(self, texts: pa.Array) -> pa.Array:
        """Return a :data:`SKETCH_SCHEMA` struct per text, with signatures packed as `bits` planes of `hashes` bits."""
        rows, shingle_hashes = self._hashed_sets(texts)
        shingle_hashes = shingle_hashes.astype(np.uint32)
        counts = np.bincount(rows, minlength=len(texts))
        non_empty_rows = np.flatnonzero(counts)
        set_starts = sizes_to_offsets(counts)[non_empty_rows]
        permuted = np.empty_like(shingle_hashes)

        min_hashes = np.zeros((len(texts), self.hashes), np.uint32)
        for column, multiplier in enumerate(
            mix64(np.arange(1, self.hashes + 1)).astype(np.uint32) | 1
        ):
            min_hashes[non_empty_rows, column] = np.minimum.reduceat(
                np.multiply(shingle_hashes, multiplier, out=permuted), set_starts
            )

        band_count = self.hashes // self.band_width
        bands = mix64(np.arange(band_count))
        for start in range(0, band_count * self.band_width, band_count):
            bands = mix64(bands + min_hashes[:, start : start + band_count])
        planes = np.hstack(
            [np.packbits(min_hashes >> bit & 1, axis=1) for bit in range(self.bits)]
        )
        signatures = to_byte_strings(
            planes.ravel(), np.arange(len(texts) + 1) * planes.shape[1]
        )
        return to_struct_array(
            n_shingles=counts,
            signature=signatures,
            bands=matrix_to_list_array(bands.view(np.int64)),
        )

    def unpack(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into a uint64 array indexed by bit plane and text."""
        return (
            flatten_texts(signatures)[0]
            .view(np.uint64)
            .reshape(len(signatures), self.bits, -1)
            .swapaxes(0, 1)
            .copy()
        )

    def estimate(
        self, planes: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Estimate the Jaccard similarity of `row` to `candidates` from matching hashes, correcting for collisions."""
        mismatches = np.bitwise_or.reduce(
            planes.take(candidates, axis=1) ^ planes[:, [row]]
        )
        return self._corrected(
            self.hashes - np.bitwise_count(mismatches).sum(axis=1, dtype=np.int64)
        )

    def link(self, tile: pa.Table) -> pa.Table:
        """Merge the `component`s of verified near-duplicate pairs in a tile and return each `node`'s new `root`.

        If the tile has two values of `side`, only cross-side pairs are compared. Already connected pairs are
        skipped, so a tile of near duplicates takes about one comparison per text.
        """
        components = tile["component"].combine_chunks()
        keys = np.column_stack([np.asarray(components.field(name)) for name in DOC_KEY])
        _, unique_indices, labels = np.unique(
            keys, axis=0, return_index=True, return_inverse=True
        )
        planes = self.unpack(tile["signature"])
        sides = np.asarray(tile["side"])
        shingle_sets = None
        is_pending = sides == sides.max()
        for row in np.flatnonzero(sides == sides.min()):
            is_pending[row] = False
            candidates = np.flatnonzero(is_pending & (labels != labels[row]))
            candidates = candidates[
                self.estimate(planes, row, candidates) >= self.least_estimate
            ]
            if len(candidates):
                shingle_sets = shingle_sets or _ShingleSets(tile["text"], self.shingle)
                merged_labels = np.append(
                    labels[shingle_sets.similar(row, candidates, self.threshold)],
                    labels[row],
                )
                labels[np.isin(labels, merged_labels)] = merged_labels.min()
        roots = unique_indices[labels[unique_indices]]
        return pa.table(
            {"node": components.take(unique_indices), "root": components.take(roots)}
        ).filter(roots != unique_indices)


class _ShingleSets:
    """Exact shingle sets for a batch of texts. Shingle ids are based on the words themselves rather than hashes."""

    def __init__(self, texts: pa.Array, shingle: int):
        words = Words(texts, NON_SPACE, lower=True)
        rows, starts, sizes = words.windows(shingle, keep_short=True)
        unique_indices, shingle_ids = words.kinds(starts, sizes)
        rows, shingle_ids = distinct_pairs(rows, shingle_ids)
        self._sizes = np.bincount(rows, minlength=len(texts))
        self._sets = np.split(shingle_ids, np.cumsum(self._sizes))
        self._marks = np.zeros(len(unique_indices), np.int32)

    def similar(
        self, row: int, candidates: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return the `candidates` whose exact Jaccard similarity to `row` is at least `threshold`."""
        self._marks[self._sets[row]] = 1
        candidate_shingles = np.concatenate(
            [self._sets[candidate] for candidate in candidates.tolist()]
        )
        intersection_sizes = np.add.reduceat(
            self._marks[candidate_shingles],
            sizes_to_offsets(self._sizes[candidates])[:-1],
            dtype=np.int32,
        ).astype(int)
        self._marks[self._sets[row]] = 0
        union_sizes = self._sizes[row] + self._sizes[candidates] - intersection_sizes
        return candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
