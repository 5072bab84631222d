"""Deterministic sampling and train/test splits. Results depend on row values and the seed, not on row order."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from affinity.functions.expressions import double_literal, alias_exprs, row_hash_uniform
from affinity.lineage import checkpoint
from affinity.operators.degrees import get_key_columns
from affinity.operators.numbering import number_rows
from affinity.operators.skew import join_lookup_table, repeat_rows

SEED = 42


def sample_rows(rows: DataFrame, share: float, seed: int = SEED) -> DataFrame:
    """Sample each row with probability `share`, without a shuffle. Duplicate rows are kept or dropped together."""
    _validate_fraction(share)
    if share == 1:
        return rows
    return rows.where(
        f"{row_hash_uniform('sample', seed, rows.columns)} < {double_literal(share)}"
    )


def draw_nested_samples(
    rows: DataFrame, percents: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Draw several :func:`sample_rows` samples in one pass, labeling each with `sample_percent`.

    Each sample is a superset of the smaller ones, so rows in a small run also appear in a larger run.
    """
    largest_sample = sample_rows(rows, max(percents) / 100, seed)
    exploded = largest_sample.selectExpr(
        f"explode(array({', '.join(map(str, percents))})) AS sample_percent", "*"
    )
    return exploded.where(
        f"{row_hash_uniform('sample', seed, rows.columns)} < sample_percent / 100"
    )


def split_by_chance(
    rows: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column: 'test' with probability `test_share`, otherwise 'train'.

    Each user's row with the smallest hash value stays in the training set, so the test set has no
    cold-start users. Only the rows sampled for testing are shuffled.
    """
    _validate_fraction(test_share)
    user_col, _ = get_key_columns(rows)
    columns = [f"`{name}`" for name in rows.columns]
    hashed = rows.selectExpr(
        "*", f"{row_hash_uniform('split', seed, rows.columns)} AS _draw"
    )
    train_rows = hashed.where(f"_draw > {double_literal(test_share)}").selectExpr(
        *columns, "'train' AS fold"
    )

    # Duplicate rows have the same hash value, but only one of them is moved back to the training set.
    test_candidates = checkpoint(
        _count_duplicates(hashed.where(f"_draw <= {double_literal(test_share)}"))
    )
    min_hashes = test_candidates.groupBy(user_col).agg(
        *alias_exprs(_smallest="min(_draw)")
    )
    labeled = join_lookup_table(
        repeat_rows(test_candidates, "_copies", "_copy"), min_hashes, user_col
    ).selectExpr(
        *columns, "IF(_draw = _smallest AND _copy = 0, 'train', 'test') AS fold"
    )
    return train_rows.unionByName(labeled)


def split_by_fraction(
    rows: DataFrame, test_share: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add a `fold` column: a random floor(n * (1 - test_share)) of each user's n rows are 'train', the rest 'test'.

    Rows are ranked by their position in a global sort rather than by a per-user window,
    so a very active user's rows are spread across many tasks.
    """
    _validate_fraction(test_share)
    user_col, _ = get_key_columns(rows)
    indexed_copies = repeat_rows(_count_duplicates(rows), "_copies", "_copy")
    hashed = indexed_copies.selectExpr(
        "*", f"{row_hash_uniform('shuffle', seed, [*rows.columns, '_copy'])} AS _draw"
    )
    numbered = number_rows(
        hashed.drop("_copies", "_copy"), [user_col, "_draw"], "_position"
    )

    train_share = 1 - Fraction(test_share).limit_denominator(1_000_000)
    train_count_expr = (
        f"count(*) * {train_share.numerator} DIV {train_share.denominator}"
    )
    split_points = numbered.groupBy(user_col).agg(
        *alias_exprs(_first_test=f"min(_position) + {train_count_expr}")
    )
    labeled = join_lookup_table(numbered, split_points, user_col).selectExpr(
        "*", "IF(_position < _first_test, 'train', 'test') AS fold"
    )
    return labeled.drop("_draw", "_position", "_first_test")


def select_fold(split: DataFrame, fold: str) -> DataFrame:
    """Return the rows of the given fold, without the `fold` column."""
    return split.where(f"fold = '{fold}'").drop("fold")


def _count_duplicates(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*(f"`{name}`" for name in rows.columns)).agg(
        *alias_exprs(_copies="count(*)")
    )


def _validate_fraction(share: float) -> None:
    if not 0 <= share <= 1:
        raise ValueError(f"a share must be between 0 and 1, got {share}")
