"""Property-based tests that compare the executor-side array kernels with pure Python on small inputs."""

import math
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from affinity.llm.binomial import binomial_cdf, clopper_pearson_upper_bound
from affinity.llm.fingerprints import RollingHash, find_minimizer_runs
from affinity.llm.fm_index import FMIndex
from affinity.llm.identifiers import IDENTIFIER_KINDS, find_identifiers
from affinity.llm.minhash import MinHash
from affinity.llm.packing import best_two_fit
from affinity.llm.sorted_runs import front_decode, front_encode, merge_runs
from affinity.llm.spans import sizes_to_offsets
from affinity.llm.words import ALPHANUMERIC, NON_SPACE, Words
from tests.llm import brute_force
from tests.llm.support import replace_random_words, generate_text

deterministic_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=200
)
BYTE_STRINGS = st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=6).map(bytes)


@deterministic_settings
@given(st.lists(st.text("aB9É_ \n\x0b\0\u00a0", max_size=12), min_size=1, max_size=5))
def test_word_tokenization_matches_reference_regexes(texts):
    for words, tokenize in (
        (Words(pa.array(["skipped", *texts])[1:], NON_SPACE), brute_force.spaced_words),
        (Words(pa.array(texts), ALPHANUMERIC, lower=True), brute_force.plain_words),
    ):
        tokens = words.vocabulary.take(words.ids).cast(pa.string()).to_pylist()
        assert [tokens[start:end] for start, end in pairwise(words.bounds)] == list(
            map(tokenize, texts)
        )


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=30), min_size=1, max_size=4),
    st.integers(1, 6),
)
def test_each_window_has_one_minimizer_shared_by_identical_windows(
    texts, minimizer_length
):
    symbols = np.array(sum(texts, []), np.uint8)
    offsets = sizes_to_offsets(list(map(len, texts)))
    runs = find_minimizer_runs(RollingHash(symbols), offsets, 6, minimizer_length)
    minimizer_by_window = {}
    starts = []
    for _, run_start, run_length, position, fingerprint in zip(*runs):
        for start in range(run_start, run_start + run_length):
            starts.append(start)
            minimizer = (position - start, fingerprint)
            assert (
                minimizer_by_window.setdefault(
                    symbols[start : start + 6].tobytes(), minimizer
                )
                == minimizer
            )
    assert starts == [
        start
        for text_start, text_end in pairwise(offsets)
        for start in range(text_start, text_end - 5)
    ]


@deterministic_settings
@given(
    st.lists(
        st.lists(BYTE_STRINGS, min_size=1, max_size=6).map(sorted),
        min_size=1,
        max_size=7,
    )
)
def test_front_coded_runs_round_trip_and_merge_with_correct_lcp_array(runs):
    strings = sum(runs, [])
    offsets = sizes_to_offsets(list(map(len, runs)))
    matrix = np.array([list(string.ljust(6, b"\0")) for string in strings], np.uint8)
    sizes = np.array(list(map(len, strings)), np.int16)
    prefix_lengths, suffixes = front_encode(matrix, sizes, offsets[:-1])
    assert (front_decode(prefix_lengths, sizes, suffixes, 6) == matrix).all()

    order, lcp = merge_runs(prefix_lengths, sizes, suffixes, offsets)
    assert sorted(order) == list(range(len(strings))) and [
        strings[i] for i in order
    ] == sorted(strings)
    assert lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise([b"", *sorted(strings)])
    ]


@deterministic_settings
@given(
    st.lists(st.integers(1, 3), max_size=80),
    st.lists(
        st.lists(st.integers(1, 3), min_size=1, max_size=4), min_size=1, max_size=5
    ),
    st.sampled_from([1, 3, 16]),
)
def test_fm_index_locates_every_occurrence(text, patterns, sample_interval):
    text, sizes = [1, 2, 3, *text], np.array(list(map(len, patterns)))
    matches = FMIndex(np.array(text), sample_interval).find(
        np.array(sum(patterns, [])), sizes_to_offsets(sizes)[:-1], sizes
    )
    assert sorted(zip(*matches)) == [
        (pattern_index, start)
        for pattern_index, pattern in enumerate(patterns)
        for start in range(len(text))
        if text[start : start + len(pattern)] == pattern
    ]


@settings(deterministic_settings, max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(
            [*"@@..+- (a_é0", "a.b", "1.2", "256", "0007", "4111 1111 ", "11111111"]
        ),
        max_size=14,
    )
)
def test_identifiers_match_reference_regexes(fragments):
    text = "".join(fragments).encode()
    actual = [
        (IDENTIFIER_KINDS[kind], *(len(text[:offset].decode()) for offset in span))
        for kind, *span, _ in find_identifiers(text)
    ]
    assert actual == brute_force.identifiers(text.decode())


def test_identifier_scan_avoids_quadratic_time_on_long_runs():
    assert not list(
        find_identifiers(
            b"9" * 1_000_000 + b" a" + b"a" * 1_000_000 + b"@" + b"@a" * 200_000
        )
    )


@deterministic_settings
@given(st.lists(st.integers(1, 20), max_size=40))
def test_bins_are_packed_contiguously_and_cannot_be_merged(sizes):
    bins, offsets = best_two_fit(np.array(sizes, int), 20)
    bin_loads = {}
    for bin_id, offset, size in sorted(zip(bins, offsets, sizes)):
        assert offset == bin_loads.get(bin_id, 0)
        bin_loads[bin_id] = offset + size
    assert max(bin_loads.values(), default=0) <= 20
    assert len(bin_loads) < 2 or sum(sorted(bin_loads.values())[:2]) > 20


def test_best_two_fit_replaces_smallest_item_with_pair_to_save_a_bin():
    bins, _ = best_two_fit(np.array([5, 4, 4, 3, 2, 2]), 10)
    assert np.bincount(bins, [5, 4, 4, 3, 2, 2]).tolist() == [10, 10]


@pytest.mark.parametrize("bits", [1, 4])
def test_corrected_minhash_estimates_are_unbiased(bits):
    minhash = MinHash(shingle=3, bits=bits)
    errors = []
    for seed in range(60):
        pair = [
            generate_text(seed, 200),
            replace_random_words(generate_text(seed, 200), seed, 3 * seed),
        ]
        bit_planes = minhash.unpack(minhash.sketch(pa.array(pair)).field("signature"))
        left, right = (brute_force.shingles(text, 3) for text in pair)
        errors += [
            minhash.estimate(bit_planes, 0, np.array([1]))[0]
            - len(left & right) / len(left | right)
        ]
    assert bit_planes.nbytes == 2 * 192 * bits // 8
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.09


@deterministic_settings
@given(st.integers(0, 300), st.integers(0, 300), st.floats(0.001, 0.999))
def test_binomial_cdf_matches_direct_summation(successes, trials, p):
    terms = (
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k)
        for k in range(min(successes, trials) + 1)
    )
    assert binomial_cdf(successes, trials, p) == pytest.approx(sum(terms), abs=1e-11)


def test_clopper_pearson_upper_bound_matches_closed_form_for_zero_failures():
    assert clopper_pearson_upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05**0.01)
