"""Compare each query with its brute-force reference, on generated documents plus edge cases and on empty input.

The texts and addresses in this module are synthetic.
"""

from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from affinity.llm import queries
from affinity.llm.tokenizing import load_default_tokenizer
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_DOCS,
    assert_leading_columns_equal,
    fail_first_task_attempt,
    generate_text,
    write_corpus,
)
from tests.support import read_table_rows

EDGE_CASE_ITEMS = [
    (900, "ONE!"),
    (900, generate_text(2, 12)),
    (1000, generate_text(2, 70)),
    (None, "b a b"),
    (901, None),
    (902, "?"),
]
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (-7, None, None),
    (-6, 1, 0),
    (2**40, 0, 1),
    (2**40, 1, 0),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def corpus(request, folders, tmp_path_factory):
    tables = {"documents": [], "benchmark": []}
    if request.param == "odd":
        tables = {
            "documents": read_table_rows(
                folders["small"], "documents", "doc_id", "text"
            )
            + EDGE_CASE_DOCS,
            "benchmark": read_table_rows(folders["small"], "benchmark")
            + EDGE_CASE_ITEMS,
            "labels": read_table_rows(folders["small"], "labels") + EDGE_CASE_LABELS,
        }
    return write_corpus(tmp_path_factory.mktemp("corpus"), **tables), tables


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.suffix_dedup, brute_force.suffix_dedup),
        (queries.substring_dedup, brute_force.substring_dedup),
        (queries.near_dedup, brute_force.near_duplicates),
        (queries.quality_rules, brute_force.quality_counts),
        (queries.license_scan, brute_force.license_phrases),
        (queries.personal_data, brute_force.identifier_counts),
    ],
)
def test_query_matches_brute_force(spark, corpus, query, plain):
    data_dir, tables = corpus
    assert_leading_columns_equal(query(spark, data_dir), plain(tables["documents"]))


@pytest.mark.parametrize(
    ("query", "plain"),
    [
        (queries.suffix_dedup, brute_force.suffix_dedup),
        (queries.substring_dedup, brute_force.substring_dedup),
        (queries.near_dedup, brute_force.near_duplicates),
        (queries.personal_data, brute_force.identifier_counts),
    ],
)
def test_task_retries_do_not_change_results(spark, tmp_path, monkeypatch, query, plain):
    original_read = queries.read_table
    failure_marker = tmp_path / "failed"
    monkeypatch.setattr(
        queries,
        "read_table",
        lambda *args: fail_first_task_attempt(original_read(*args), failure_marker),
    )
    docs = [
        (
            doc_id,
            f"{generate_text(doc_id % 5, 80)} u{doc_id % 2}@mail.example {generate_text(doc_id, 3)}",
        )
        for doc_id in range(20)
    ]
    assert_leading_columns_equal(
        query(spark, write_corpus(tmp_path, documents=docs)), plain(docs)
    )
    assert failure_marker.exists()


def test_decontamination_matches_brute_force(spark, corpus):
    data_dir, tables = corpus
    expected = brute_force.decontamination(tables["documents"], tables["benchmark"])
    assert_leading_columns_equal(queries.decontamination(spark, data_dir), expected)


def test_sequence_packing_places_each_token_once_with_high_utilization(spark, corpus):
    data_dir, tables = corpus
    packed_df = queries.sequence_packing(spark, data_dir)
    assert_leading_columns_equal(
        packed_df,
        brute_force.chunk_tokens(
            tables["documents"], Tokenizer.from_file(load_default_tokenizer())
        ),
    )
    sequence_lengths = defaultdict(int)
    for chunk in sorted(packed_df.collect(), key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values(), default=0) <= 1024 and sum(
        sequence_lengths.values()
    ) >= 0.97 * 1024 * len(sequence_lengths)


def test_every_row_gets_a_toxicity_score(spark, corpus):
    data_dir, tables = corpus
    scored_df = queries.toxicity(spark, data_dir)
    assert_leading_columns_equal(
        scored_df,
        [
            (doc_id, brute_force.is_held_out(doc_id))
            for doc_id, _ in tables["documents"]
        ],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scored_df.collect()
    )
