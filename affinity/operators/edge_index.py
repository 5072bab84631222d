"""Pre-partitioned edges for iterative algorithms that repeatedly join them with vertex state."""

from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.lineage import checkpoint
from affinity.operators.skew import can_broadcast
from affinity.session import choose_task_count

MIN_EDGES_PER_TASK = 50_000
MOST_EDGES_PER_TASK = 4_000_000
# Only vertices with an edge have state, so the edge count bounds the state size.
STATE_VALUES_PER_EDGE = 6


class EdgeIndex:
    """Cached edges (`src`, `dst` and any payload) that join with vertex state without being reshuffled.

    For small graphs, the state is broadcast and the edges are partitioned by `dst`, so aggregating
    incoming messages needs no shuffle. For large graphs, the edges are partitioned by `src`. Edges
    of hubs (high-degree vertices) are then salted across several partitions, and the hub's state is
    replicated to each. `wide` state, which has array columns, is never broadcast.

    The edges should be checkpointed so that lost partitions can be rebuilt, and parallel edges
    should already be merged. Use the index as a context manager to release the cache.
    """

    def __init__(self, edges: DataFrame, edge_count: int, wide: bool = False):
        spark = edges.sparkSession
        # Use at least two partitions, since Spark doesn't preserve the partitioning with only one.
        self.partitions = max(
            2,
            choose_task_count(
                spark, edge_count, MIN_EDGES_PER_TASK, MOST_EDGES_PER_TASK
            ),
        )
        if not wide and can_broadcast(spark, edge_count * STATE_VALUES_PER_EDGE):
            self._hubs = None
            self.edges = edges.repartition(self.partitions, "dst").persist()
            return

        # A hub has more than a quarter of a partition's edges, so there are at most four per partition.
        hub_threshold = edge_count // (4 * self.partitions) + 1
        hubs = edges.groupBy("src").count().where(f"count > {hub_threshold}")
        self._hubs = F.broadcast(
            checkpoint(
                hubs.selectExpr("src", f"ceil(count / {hub_threshold}) AS pieces")
            )
        )
        self.edges = self._salted(
            edges, "pmod(xxhash64(dst), coalesce(pieces, 1))"
        ).persist()

    @property
    def broadcasts(self) -> bool:
        """Whether the state is broadcast, so that sending and aggregating messages needs no shuffle."""
        return self._hubs is None

    def send(self, state: DataFrame) -> DataFrame:
        """Join each edge with the state of its `src`. Expects at most a few state rows per vertex."""
        if self.broadcasts:
            return self.edges.join(F.broadcast(state), "src")
        replicated_state = self._salted(
            state, "explode(sequence(0L, coalesce(pieces, 1) - 1))"
        )
        return self.edges.join(replicated_state.hint("shuffle_hash"), ["src", "salt"])

    def _salted(self, df: DataFrame, salt_expr: str) -> DataFrame:
        salted = df.join(self._hubs, "src", "left").selectExpr(
            *df.columns, f"{salt_expr} AS salt"
        )
        return salted.repartition(self.partitions, "src", "salt")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *error: object) -> None:
        self.edges.unpersist()
