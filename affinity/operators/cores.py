"""K-core filtering: keep the ratings in which every user and every item has at least k rows.

Each round drops users with fewer than k remaining rows, recomputes the degrees, and then does the
same for items. The loop runs on pair counts that are partitioned once, not on the ratings, so only
the dropped keys and their neighbors' degree decrements are shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame

from affinity.functions.expressions import alias_exprs
from affinity.lineage import (
    checkpoint,
    checkpoint_and_count,
    checkpoint_measured,
    release_checkpoints,
)
from affinity.operators.cleaning import exclude_keys
from affinity.operators.degrees import (
    ID_KEYS,
    VERTEX_KINDS,
    unpivot_keys,
    summarize_degrees_by_level,
    get_key_columns,
    count_pairs,
    count_by_level,
)
from affinity.operators.edge_index import STATE_VALUES_PER_EDGE, EdgeIndex
from affinity.operators.sampling import SEED
from affinity.operators.skew import can_broadcast, join_lookup_table, with_join_hint
from affinity.sources.files import scratch_folder
from affinity.sources.tables import materialize_parquet


@dataclass(frozen=True)
class PeelingResult:
    """Per-round results of k-core peeling for one or more values of k."""

    pairs: DataFrame
    """The input pair counts."""
    dropped: list[DataFrame]
    """Cumulative dropped keys (`k`, `kind`, `key`) after each round."""
    row_counts: list[int]
    """Remaining row count after each round, summed over all values of k."""
    converged: bool
    """Whether the last round dropped no rows."""


@dataclass(frozen=True)
class KCoreResult:
    """The rows kept by the k-core filter, the row count after each round, and whether it converged."""

    rows: DataFrame
    row_counts: list[int]
    converged: bool


def k_core(df: DataFrame, k: int = 5, rounds: int | None = None) -> KCoreResult:
    """Filter `df` until it converges to the exact k-core or the `rounds` limit is reached."""
    peeling = peel(count_pairs(df), [k], rounds)
    return KCoreResult(
        exclude_keys(df, peeling.dropped[-1]), peeling.row_counts, peeling.converged
    )


def summarize_core_rounds(df: DataFrame, k: int = 5, rounds: int = 10) -> DataFrame:
    """Return counts, degree statistics and a convergence flag for each round and vertex kind."""
    peeling = peel(count_pairs(df), [k], rounds)
    round_numbers = range(1, len(peeling.dropped) + 1)
    dropped_by_round = [
        keys.selectExpr("kind", "key", f"{n} AS level")
        for n, keys in zip(round_numbers, peeling.dropped)
    ]
    pairs = mark_drop_levels(peeling.pairs, reduce(DataFrame.union, dropped_by_round))
    return summarize_degrees_by_level(pairs, round_numbers).selectExpr(
        "level AS round_no",
        "kind",
        "row_count",
        "key_count",
        "mean_degree",
        "stddev_degree",
        "min_degree",
        "max_degree",
        f"{peeling.converged} AND level = {round_numbers[-1]} AS converged",
    )


def sweep_k_core(
    df: DataFrame, k_values: Sequence[int] = (2, 3, 4, 5), rounds: int = 5
) -> DataFrame:
    """Count the remaining users, items and rows for each k in a single peeling loop.

    `best_by_area` flags the k that maximizes users times items, and `best_by_rows` the k that keeps
    the most rows. A larger k never keeps more data and ties go to the smallest k, so the counts
    are more informative than the flags.
    """
    k_values = sorted(set(k_values))
    peeling = peel(count_pairs(df), k_values, rounds)
    pairs = mark_drop_levels(
        peeling.pairs, peeling.dropped[-1].withColumnRenamed("k", "level")
    )
    counts = count_by_level(pairs, k_values).withColumnRenamed("level", "k")
    area_expr = "cast(user_count AS decimal(18)) * item_count"
    return counts.selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {area_expr} DESC, row_count DESC, k) = 1 AS best_by_area",
        "row_number() OVER (ORDER BY row_count DESC, k) = 1 AS best_by_rows",
    )


def sweep_k_core_on_sample(
    df: DataFrame,
    share: float = 0.3,
    k_values: Sequence[int] = (2, 3, 4, 5),
    rounds: int = 5,
    seed: int = SEED,
) -> DataFrame:
    """Run :func:`sweep_k_core` on one Bernoulli sample. Duplicate rows are sampled independently."""
    sample = df.select(*get_key_columns(df)).sample(share, seed)
    return sweep_k_core(sample, k_values, rounds).selectExpr(
        "k",
        f"{df.count()}L AS input_rows",
        f"{sample.count()}L AS sample_rows",
        "user_count",
        "item_count",
        "row_count",
        "best_by_area AS chosen",
    )


def peel(
    pairs: DataFrame, k_values: Sequence[int], rounds: int | None
) -> PeelingResult:
    """Run k-core peeling on the output of :func:`~affinity.operators.degrees.count_pairs`."""
    if not k_values or min(k_values) < 1 or (rounds is not None and rounds < 1):
        raise ValueError("the core filter needs k and rounds of at least 1")
    pairs, pair_stats = checkpoint_measured(
        pairs, pairs="count(*)", rows="coalesce(sum(rows), 0)"
    )
    degrees = checkpoint(
        unpivot_keys(pairs, "rows")
        .groupBy("kind", "key")
        .agg(*alias_exprs(degree="sum(rows)"))
    )
    explode_k_expr = f"explode(array({', '.join(map(str, k_values))})) AS k"
    low_degree_keys = degrees.selectExpr(
        explode_k_expr, "kind", "key", "degree", "0L AS lost"
    ).where("degree < k")
    low_degree_users = low_degree_keys.where("kind = 'user'")
    low_degree_items = low_degree_keys.where("kind = 'item'")

    def compute_degree_decrements(
        index: EdgeIndex, kind: str, dropped_neighbors: DataFrame
    ) -> DataFrame:
        """Count the rows lost to dropped neighbors for each affected key with an initial degree of at least k."""
        removed_edges = index.send(
            dropped_neighbors.selectExpr("key AS src", "k")
        ).where("degree >= k")
        decrements = removed_edges.groupBy("dst", "k", "degree").agg(
            *alias_exprs(lost="sum(rows)")
        )
        return decrements.selectExpr(
            "k", f"'{kind}' AS kind", "dst AS key", "degree", "lost"
        )

    dropped = []
    row_counts = [pair_stats["rows"] * len(k_values)]
    with (
        EdgeIndex(
            _build_incoming_edges("user", pairs, degrees), pair_stats["pairs"]
        ) as to_users,
        EdgeIndex(
            _build_incoming_edges("item", pairs, degrees), pair_stats["pairs"]
        ) as to_items,
    ):
        dropped_users = low_degree_users
        while True:
            dropped_items, drop_stats = checkpoint_measured(
                compute_degree_decrements(to_items, "item", dropped_users).union(
                    low_degree_items
                ),
                keep="degree - lost < k",
                rows="coalesce(sum(IF(degree - lost < k, degree, lost)), 0)",
            )
            row_counts.append(row_counts[0] - drop_stats["rows"])
            dropped.append(
                dropped_users.union(dropped_items).select("k", "kind", "key")
            )
            converged = row_counts[-1] == row_counts[-2]
            if converged or len(dropped) == rounds:
                dropped[-1] = checkpoint(dropped[-1])
                return PeelingResult(pairs, dropped, row_counts[1:], converged)
            dropped_users = (
                compute_degree_decrements(to_users, "user", dropped_items)
                .where("degree - lost < k")
                .union(low_degree_users)
            )


def mark_drop_levels(pairs: DataFrame, dropped_keys: DataFrame) -> DataFrame:
    """Add `gone_at`: the lowest `level` at which the pair's user or item was dropped, or null if neither was."""
    first_drops = dropped_keys.groupBy("kind", "key").agg(
        *alias_exprs(level="min(level)")
    )
    joined = pairs
    for kind, id_column in zip(VERTEX_KINDS, ID_KEYS):
        drop_levels = first_drops.where(f"kind = '{kind}'").selectExpr(
            f"key AS {id_column}", f"level AS {kind}_exit"
        )
        joined = join_lookup_table(joined, drop_levels, id_column, "left")
    return joined.selectExpr(*pairs.columns, "least(user_exit, item_exit) AS gone_at")


def compute_core_numbers(df: DataFrame) -> DataFrame:
    """Return `degree` and `core_number` (the largest k whose core contains the vertex) per `kind` and `id`.

    Estimates start at the degrees and are repeatedly replaced by the h-index: the largest h such
    that h of a vertex's rows have a neighbor estimated at h or more. They decrease monotonically
    to the core numbers (Montresor, De Pellegrini and Miorandi, "Distributed k-core decomposition"),
    so all values of k are computed together. When a full pass would shuffle the pairs, only the
    vertices whose estimate may have decreased are recomputed.
    """
    pairs, pair_stats = checkpoint_measured(
        count_pairs(df), pairs="count(*)", total="sum(rows)"
    )
    items = (
        pairs.groupBy("item_id")
        .agg(*alias_exprs(core_number="sum(rows)"))
        .withColumnRenamed("item_id", "id")
    )
    previous_total = pair_stats["total"]
    with (
        EdgeIndex(
            _build_incoming_edges("user", pairs), pair_stats["pairs"]
        ) as to_users,
        EdgeIndex(
            _build_incoming_edges("item", pairs), pair_stats["pairs"]
        ) as to_items,
    ):
        if not to_users.broadcasts:
            return _converge_core_numbers(to_users, to_items, items)
        while True:
            users = _h_index(_propagate_estimates(to_users, items), "user")
            items, item_stats = checkpoint_measured(
                _h_index(_propagate_estimates(to_items, users), "item"),
                total="sum(core_number)",
            )
            if item_stats["total"] == previous_total:
                return checkpoint(users).union(items)
            previous_total = item_stats["total"]


def _build_incoming_edges(
    kind: str, pairs: DataFrame, degrees: DataFrame | None = None
) -> DataFrame:
    """Convert pairs to edges into vertices of `kind`, adding the `degree` of `dst` if `degrees` is given."""
    dst, src = ID_KEYS if kind == "user" else reversed(ID_KEYS)
    edges = pairs.selectExpr(f"{src} AS src", f"{dst} AS dst", "rows")
    if degrees is None:
        return edges
    return join_lookup_table(
        edges,
        degrees.where(f"kind = '{kind}'").selectExpr("key AS dst", "degree"),
        "dst",
    )


def _converge_core_numbers(
    to_users: EdgeIndex, to_items: EdgeIndex, item_degrees: DataFrame
) -> DataFrame:
    """Compute core numbers with one full pass over the pairs, then update incrementally until convergence."""
    users = checkpoint(
        _h_index(_propagate_estimates(to_users, item_degrees), "user").selectExpr(
            "*", "degree AS before"
        )
    )
    items = checkpoint(
        _h_index(_propagate_estimates(to_items, users), "item").selectExpr(
            "*", "degree AS before"
        )
    )
    estimates = {"user": users, "item": items}
    indexes = {"user": to_users, "item": to_items}
    kind, neighbor_kind = VERTEX_KINDS
    # Materialize to Parquet: a checkpoint inherits its plan's size estimate, which these joins would square on every pass.
    with scratch_folder(users.sparkSession, "cores") as scratch_dir:
        for iteration in count():
            updated = _update_core_estimates(
                estimates[kind],
                estimates[neighbor_kind],
                kind,
                indexes[kind],
                indexes[neighbor_kind],
            )
            if updated is None:
                return checkpoint(
                    estimates["user"].union(estimates["item"]).drop("before")
                )
            estimates[kind] = materialize_parquet(updated, f"{scratch_dir}/{iteration}")
            kind, neighbor_kind = neighbor_kind, kind


def _update_core_estimates(
    estimates: DataFrame,
    neighbors: DataFrame,
    kind: str,
    incoming: EdgeIndex,
    outgoing: EdgeIndex,
) -> DataFrame | None:
    """Update `estimates` after their neighbors' have decreased from `before`. Return None if none is affected.

    A vertex is only affected when a neighbor's estimate drops from at least its own to below it.
    """
    changed_neighbors = neighbors.where("core_number < before").selectExpr(
        "id AS src", "core_number", "before"
    )
    bounds_by_dst = (
        incoming.send(changed_neighbors)
        .groupBy("dst")
        .agg(*alias_exprs(low="min(core_number)", high="max(before)"))
    )
    change_bounds, bounds_count = checkpoint_and_count(
        bounds_by_dst.withColumnRenamed("dst", "id")
    )
    if not bounds_count:
        return None
    candidates = estimates.join(
        with_join_hint(change_bounds, STATE_VALUES_PER_EDGE * bounds_count), "id"
    )
    affected_vertices = checkpoint(
        candidates.where("low < core_number AND core_number <= high").select(
            "id", "degree"
        )
    )
    vertex_count, row_count = affected_vertices.selectExpr(
        "count(*)", "sum(degree)"
    ).first()
    release_checkpoints(change_bounds)
    if not vertex_count:
        return None
    affected_edges = outgoing.send(
        affected_vertices.selectExpr("id AS src")
    ).selectExpr("dst AS id", "src AS dst", "rows")
    if can_broadcast(estimates.sparkSession, STATE_VALUES_PER_EDGE * row_count):
        affected_edges = affected_edges.hint("broadcast")
    messages = join_lookup_table(
        affected_edges, neighbors.selectExpr("id", "core_number AS level"), "id"
    )
    new_estimates = with_join_hint(
        _h_index(messages, kind).selectExpr("id", "core_number AS anew"),
        STATE_VALUES_PER_EDGE * vertex_count,
    )
    return estimates.join(new_estimates, "id", "left").selectExpr(
        "kind",
        "id",
        "degree",
        "coalesce(anew, core_number) AS core_number",
        "core_number AS before",
    )


def _propagate_estimates(index: EdgeIndex, estimates: DataFrame) -> DataFrame:
    """Join each indexed edge with the core number estimate of its `src`, as `level`."""
    return index.send(estimates.selectExpr("id AS src", "core_number AS level"))


def _h_index(messages: DataFrame, kind: str) -> DataFrame:
    """Estimate the core number of each `dst` as the row-weighted h-index of its neighbors' `level`."""
    # Pre-aggregate to one row per vertex and distinct estimate, regardless of the number of neighbors.
    level_counts = messages.groupBy("dst", "level").agg(*alias_exprs(rows="sum(rows)"))
    cumulative_counts = level_counts.selectExpr(
        "*", "sum(rows) OVER (PARTITION BY dst ORDER BY level DESC) AS at_least"
    )
    estimates = cumulative_counts.groupBy("dst").agg(
        *alias_exprs(degree="sum(rows)", h="max(least(level, at_least))")
    )
    return estimates.selectExpr(
        f"'{kind}' AS kind", "dst AS id", "degree", "h AS core_number"
    )
