"""Connected components computed with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.lineage import checkpoint_measured
from affinity.operators.skew import join_lookup_table
from affinity.session import choose_task_count


def find_connected_components(edges_df: DataFrame, edge_count: int) -> DataFrame:
    """Label each node with its component's minimum as `root`, given materialized edges from `node` to a smaller `root`.

    The minimum node itself has no output row. Each iteration points a node at its grandparent and moves its other
    edges there too (pointer jumping), so path lengths halve and the edge count never grows.
    """
    num_partitions = choose_task_count(
        edges_df.sparkSession, edge_count, fewest_rows=10_000, most_rows=2_000_000
    )
    edges_df = edges_df.coalesce(num_partitions)
    changed_count = edge_count
    while changed_count:
        parents_df = (
            edges_df.groupBy("node")
            .agg(F.min("root").alias("parent"))
            .coalesce(num_partitions)
        )
        grandparents_df = parents_df.selectExpr(
            "node AS parent", "parent AS grandparent"
        )
        updated_df = join_lookup_table(
            join_lookup_table(edges_df, parents_df, "node").coalesce(num_partitions),
            grandparents_df,
            "parent",
            "left",
        ).selectExpr(
            "if(root = parent, node, root) AS node",
            "coalesce(grandparent, parent) AS root",
            "root != parent OR grandparent IS NOT NULL AS moved",
        )
        deduplicated_df = (
            updated_df.coalesce(num_partitions)
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        edges_df, metrics = checkpoint_measured(
            deduplicated_df.coalesce(num_partitions), moved="count_if(moved)"
        )
        changed_count = metrics["moved"]
    return edges_df.select("node", "root")
