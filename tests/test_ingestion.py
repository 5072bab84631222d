"""Tests for raw file ingestion and cleaning. The reviews and malformed lines are synthetic."""

import gzip
from collections import Counter

import pytest

from affinity.functions.expressions import parse_vote_count
from affinity.operators.cleaning import filter_by_min_activity
from affinity.plans.preparation import (
    audit_raw_files,
    load_all_fields,
    load_ratings,
    load_reviews,
)
from affinity.queries import ingestion
from affinity.sources.raw import parse_reviews, read_all_fields
from affinity.sources.tables import create_local_df
from affinity.streaming.jobs import stream_reviews
from tests.support import to_multiset, read_table_rows

VALID_LINE = '{"reviewerID": "u", "asin": "007", "overall": 4, "style": {"asin": "x"}}'
LINES = [VALID_LINE, VALID_LINE, "", VALID_LINE[:-1], "not json", '{"reviewerID": "u"}']
TRAILING_CONTENT = [
    ', "summary": "stray brace"',
    ',"x":1',
    ',"closed":true} junk',
    "] junk",
    "}",
    "," + VALID_LINE,
    " " + VALID_LINE,
]
LINES_WITH_EXTRA_CONTENT = [
    *(VALID_LINE + suffix for suffix in TRAILING_CONTENT),
    '1,"record":' + VALID_LINE,
]


@pytest.fixture
def raw(tmp_path):
    (tmp_path / "raw" / "late").mkdir(parents=True)
    (tmp_path / "raw" / "a.json").write_text("\n".join(LINES))
    (tmp_path / "raw" / "late" / "b.json.gz").write_bytes(
        gzip.compress(VALID_LINE.encode())
    )
    return str(tmp_path / "raw")


def make_lines_df(spark, *lines):
    return create_local_df(spark, [[line] for line in lines], "json_text string")


def test_vote_count_parses_as_int32_or_defaults_to_zero(spark):
    expected = {
        "1,234": 1234,
        "007": 7,
        " 7 ": 7,
        "+4": 4,
        "-2": -2,
        "2147483647": 2**31 - 1,
    }
    expected |= dict.fromkeys(
        [None, "", "2.5", "1 234", "9,999,999,999", "n/a", "1e3", "٣"], 0
    )
    raw_votes_df = create_local_df(spark, [[text] for text in expected], "text string")
    assert (
        dict(raw_votes_df.selectExpr("text", parse_vote_count("text")).collect())
        == expected
    )


def test_type_mismatch_nulls_only_the_affected_field(spark):
    line = '{"verified": "Y", "overall": {"stars": 4}, "reviewerID": 12, "asin": ["p"], "vote": 3, "summary": "true"}'
    assert to_multiset(parse_reviews(make_lines_df(spark, line))) == Counter(
        [("12", None, None, None, None, "3", None, "true")]
    )


def test_reloading_overwrites_output(spark, raw, tmp_path, reports):
    for _ in range(2):
        stored_df = load_ratings(spark, raw, str(tmp_path / "cleaned"))
        assert to_multiset(stored_df) == Counter({("u", "007", 4.0, None): 3})
    assert [report["rows"] for report in reports("stored")] == [3, 3]


def test_load_reviews_reports_schema_and_applies_threshold(
    spark, raw, tmp_path, reports
):
    assert load_reviews(spark, raw, str(tmp_path / "three"), min_rows=3).count() == 3
    assert load_reviews(spark, raw, str(tmp_path / "four"), min_rows=4).count() == 0
    assert "vote:string" in reports("reading")[0]["schema"]


@pytest.mark.parametrize(
    "output", ["{raw}", "{raw}/..", "{raw}/cleaned", "file://{raw}/"]
)
def test_rejects_output_path_overlapping_input(spark, raw, output):
    with pytest.raises(ValueError, match="overlaps"):
        load_ratings(spark, raw, output.format(raw=raw))


def test_audit_quarantines_invalid_lines_unchanged(spark, raw, tmp_path):
    counts_df = audit_raw_files(spark, raw, str(tmp_path / "quarantine"))
    assert to_multiset(counts_df) == Counter(
        [("a.json", 6, 1, 2, 1, 2), ("b.json.gz", 1, 0, 0, 0, 1)]
    )
    quarantined_df = (
        spark.read.parquet(str(tmp_path / "quarantine"))
        .orderBy("line_id")
        .drop("line_id")
    )
    expected_classes = ["malformed", "malformed", "incomplete"]
    assert quarantined_df.collect() == [
        ("a.json", line, line_class)
        for line, line_class in zip(LINES[3:], expected_classes)
    ]


def test_read_all_fields_includes_fields_outside_review_schema(spark, raw):
    assert read_all_fields(spark, raw).columns == [
        "asin",
        "overall",
        "reviewerID",
        "style",
    ]


def test_activity_filter_is_single_pass(spark):
    interactions_df = create_local_df(
        spark, [("a", "x"), ("a", "y"), ("b", "x")], "user_id string, item_id string"
    )
    assert filter_by_min_activity(interactions_df, 2, 2).collect() == [("a", "x")]


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_approx_distinct_counts_are_within_tolerance(spark, folders, data):
    rows = [
        row[:2]
        for row in read_table_rows(folders[data], "reviews")
        if None not in row[:3]
    ]
    row_count, *approx_counts = ingestion.approx_dataset_counts(
        spark, folders[data]
    ).first()
    assert row_count == len(rows)
    exact_counts = [
        len({row[0] for row in rows}),
        len({row[1] for row in rows}),
        len(set(rows)),
    ]
    assert approx_counts == pytest.approx(exact_counts, rel=0.02)


def test_number_in_string_field_is_preserved_verbatim(spark):
    numbers = [
        "1.50",
        "1.5",
        "1e3",
        "1E+3",
        "-0",
        "0",
        "-2.5e-9",
        "1e999",
        "0.1234567890123456789012",
        "9" * 30,
    ]
    lines = [
        f'{{"summary": "a \\"7.0\\"", "reviewerID": {number}, "asin": "1.0", "overall": 4}}'
        for number in numbers
    ]
    parsed_df = parse_reviews(make_lines_df(spark, *lines)).select(
        "reviewer_id", "asin", "summary"
    )
    assert parsed_df.collect() == [(number, "1.0", 'a "7.0"') for number in numbers]


def test_supports_separate_user_and_item_thresholds(spark, raw, tmp_path):
    assert (
        load_reviews(
            spark, raw, str(tmp_path / "out"), min_rows=3, min_item_rows=4
        ).count()
        == 0
    )
    assert (
        load_reviews(
            spark, raw, str(tmp_path / "out"), min_rows=3, min_item_rows=1
        ).count()
        == 3
    )


def test_load_all_fields_preserves_unknown_fields(spark, raw, tmp_path):
    stored_df = load_all_fields(spark, raw, str(tmp_path / "out"))
    assert to_multiset(stored_df.select("style.asin")) == {("x",): 3, (None,): 1}
