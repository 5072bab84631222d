"""Spark SQL expressions shared across operators. Expressions are passed and returned as SQL strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Guards against division by zero, so that a constant signal scales to 0.
EPSILON = 1e-9
MAX_RATING = 5.0
VOTE_BOOST = 0.3
VERIFIED_BOOST = 0.2


def alias_exprs(**expressions: str) -> list[Column]:
    """Convert ``name="sql"`` arguments to aliased columns for ``agg`` and ``observe``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def double_literal(value: float | None) -> str:
    """Return a double literal. Spark would parse a bare ``0.85`` as a decimal."""
    return "double(NULL)" if value is None else f"({float(value)!r}D)"


def bigint_literal(value: int | None) -> str:
    """Return a bigint literal."""
    return "bigint(NULL)" if value is None else f"{int(value)}L"


def hash_uniform(salt: str, seed: int, *exprs: str) -> str:
    """Hash the arguments to a deterministic uniform value in [0, 1).

    Unlike ``rand()``, the result is stable across repartitioning and task retries.
    Different salts give independent values, even with the same seed.
    """
    bits = f"shiftrightunsigned(xxhash64('{salt}', {seed}L, {', '.join(exprs)}), 11)"
    return f"({bits} * {double_literal(2.0**-53)})"


def row_hash_uniform(salt: str, seed: int, columns: Sequence[str]) -> str:
    """Compute a :func:`hash_uniform` value per row that only exact duplicates share."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return hash_uniform(
        salt, seed, *(f"`{name}`, `{name}` IS NULL" for name in columns)
    )


def parse_vote_count(text: str) -> str:
    """Parse a helpful-vote count such as ``1,234`` as a 32-bit integer, defaulting to 0 if invalid."""
    digits = rf"regexp_extract(replace({text}, ',', ''), r'^\s*([+-]?[0-9]+)\s*\z', 1)"
    return f"coalesce(try_cast({digits} AS int), 0)"


def rating_weight(max_rating: float = MAX_RATING) -> str:
    """Normalize the rating by `max_rating`."""
    return f"(rating / {double_literal(max_rating)})"


def engagement_weight(
    vote_boost: float = VOTE_BOOST,
    verified_boost: float = VERIFIED_BOOST,
    max_rating: float = MAX_RATING,
) -> str:
    """Return the rating weight, boosted for helpful votes and verified purchases."""
    vote_factor = f"(1 + {double_literal(vote_boost)} * log1p(vote))"
    verified_factor = f"IF(verified, {double_literal(1 + verified_boost)}, 1D)"
    return f"({rating_weight(max_rating)} * {vote_factor} * {verified_factor})"


def min_max_scale(value: str, min_value: str, max_value: str) -> str:
    """Scale `value` from [`min_value`, `max_value`] to [0, 1]."""
    return f"(({value} - {min_value}) / ({max_value} - {min_value} + {double_literal(EPSILON)}))"


def dot_product(left: str, right: str, dim: int) -> str:
    """Compute the dot product of two arrays of length `dim`.

    The sum is unrolled because higher-order functions are interpreted. The first term deliberately uses one
    to exclude the sum from whole-stage codegen, which would generate a single method too large to compile.
    """
    first_term = f"transform(array({left}[0]), x -> x * {right}[0])[0]"
    return (
        "("
        + " + ".join(
            [first_term, *(f"{left}[{i}] * {right}[{i}]" for i in range(1, dim))]
        )
        + ")"
    )
