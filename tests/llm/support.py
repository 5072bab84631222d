"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from affinity.sources.tables import create_local_df, table_path
from tests.support import to_multiset

# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "doc",
    "variant",
    "row",
    "spans",
    "score",
    "content",
    "node",
    "length",
    "toxic",
    "stratum",
    "host",
    "a.b",
)
TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
}
SYLLABLES = "ka lo mi ne su ta vé ri po ßa du fe".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace `n_replacements` randomly chosen words with new ones."""
    words = text.split(" ")
    for position in random.Random(seed).sample(range(len(words)), n_replacements):
        words[position] = f"x{seed}x{position}"
    return " ".join(words)


EDGE_CASE_DOCS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\n\x0b\x0c\r "),
    (-4, "One"),
    (-3, "one"),
    (-2, "a\0b " * 60 + "\u00a0\u2003 😀 ÉCOLE"),
    (-1, "z" * 700),
    (2**40, generate_text(1, 90)),
    (2**40, generate_text(1, 90)),
    (2**40, generate_text(2, 70)),
    (2**40 + 1, generate_text(1, 90)),
    (2**40 + 2, generate_text(3, 30_000) + "\n" + generate_text(2, 70)),
    (None, generate_text(1, 90)),
    (None, None),
]


def make_documents_df(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string")


def write_corpus(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write the tables as Parquet, adding :data:`CONFLICTING_COLUMNS` to documents and pages; omitted tables are empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = tables.get(name, [])
        table = pa.Table.from_pylist(
            [dict(zip(columns, row, strict=True)) for row in rows], pa.schema(columns)
        )
        if name == "documents":
            table = table.append_column("lang", pa.nulls(len(rows), pa.string()))
            table = table.append_column(
                "n_chars",
                pa.array([text and len(text) or 0 for _, text in rows], pa.int64()),
            )
        for column_name in (
            CONFLICTING_COLUMNS if name in ("documents", "pages") else ()
        ):
            table = table.append_column(
                column_name, pa.array([column_name] * len(rows), pa.string())
            )
        pq.write_table(table, table_path(str(folder), name))
    return str(folder)


def fail_first_task_attempt(df: DataFrame, marker_file: Path) -> DataFrame:
    """Pass rows through unchanged, but touch `marker_file` and fail at the end of each task's first attempt."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            marker_file.touch()
            raise RuntimeError("a failure made up for the test")

    # Arrow functions can't take a column with a dot in its name.
    renamed_df = df.toDF(*(f"column_{i}" for i in range(len(df.columns))))
    return renamed_df.mapInArrow(inject_failure, renamed_df.schema).toDF(*df.columns)


def assert_leading_columns_equal(
    actual_df: DataFrame, expected: Sequence[tuple]
) -> None:
    """Assert that the leading columns of `actual_df` contain exactly the expected rows, in any order."""
    n_columns = len(expected[0]) if expected else len(actual_df.columns)
    assert to_multiset(actual_df.select(actual_df.columns[:n_columns])) == Counter(
        expected
    )
