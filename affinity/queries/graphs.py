"""Building, validating and updating the user-item graph."""

from pyspark.sql import DataFrame, SparkSession

from affinity.operators import graph
from affinity.plans import graphs, increments
from affinity.session import new_scratch_dir
from affinity.sources.tables import fold_paths, load_table, table_path


def load_graph(spark: SparkSession, sf_dir: str) -> graph.Graph:
    """Load the graph stored in a data directory."""
    return graph.Graph(
        load_table(spark, sf_dir, "graph_vertices"),
        load_table(spark, sf_dir, "graph_edges"),
    )


def typed_vertices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map users and items into a shared vertex id space, retaining their original ids."""
    ratings_df = load_table(spark, sf_dir, "interactions")
    return graph.build_vertices(ratings_df, graph.get_item_offset(ratings_df))


def graph_build_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training graph and return its stored edges, two per rating."""
    return graphs.build_graph(
        spark, table_path(sf_dir, "interactions"), new_scratch_dir(spark, "graph")
    )


def train_test_graphs_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the train and test graphs with shared vertex ids and return their stored edges."""
    return graphs.build_fold_graphs(
        spark, *fold_paths(sf_dir), new_scratch_dir(spark, "graph")
    )


def graph_edges_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the graph from `interactions`, merge in the `holdout` ratings and return the stored edges."""
    graph_dir = new_scratch_dir(spark, "graph")
    increments.merge_ratings(
        load_table(spark, sf_dir, "interactions"), graph_dir, "interactions"
    )
    return increments.merge_ratings(
        load_table(spark, sf_dir, "holdout"), graph_dir, "holdout"
    )


def graph_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find missing vertices, dangling vertices and invalid outgoing weights in the stored graph."""
    return graph.find_graph_problems(load_graph(spark, sf_dir))


def symmetrize_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add the reverse of each stored edge and renormalize outgoing weights to sum to 1."""
    return graph.symmetrize(load_table(spark, sf_dir, "graph_edges"))


def adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the adjacency list of each user and item, with one entry per rating."""
    ratings_df = load_table(spark, sf_dir, "interactions")
    return graph.build_adjacency_lists(ratings_df, graph.get_item_offset(ratings_df))


def weighted_adjacency_lists(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build adjacency lists with transition probabilities based on rating, votes and verified purchase status."""
    ratings_df = load_table(spark, sf_dir, "interactions")
    return graph.build_weighted_adjacency_lists(
        ratings_df, graph.get_item_offset(ratings_df)
    )


def adjacency_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Split weighted adjacency lists into bounded pages, for consumers that can't hold a high-degree vertex's list."""
    ratings_df = load_table(spark, sf_dir, "interactions")
    return graph.build_adjacency_pages(
        graph.compute_transition_probabilities(
            ratings_df, graph.get_item_offset(ratings_df)
        )
    )
