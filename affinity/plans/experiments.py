"""End-to-end pipelines that start from raw files and persist their stages under one base directory.

Rerunning a pipeline with the same base reuses every completed stage whose inputs and settings
haven't changed. Use a separate base for each pipeline that prepares its data differently.
"""

from functools import cache
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.operators.cleaning import VALUE_COLUMN_RENAMES
from affinity.operators.degrees import ID_KEYS
from affinity.operators.encoding import encode_ids
from affinity.operators.graph import Graph, get_item_offset, build_pagerank_graph
from affinity.operators.metrics import compute_hit_user_metrics, check_user_overlap
from affinity.operators.pagerank import (
    DEFAULT_SOURCE,
    RESTART_PROBABILITY,
    personalized_pagerank,
    get_top_items,
)
from affinity.operators.profiling import column_summary, dataset_counts
from affinity.operators.ranking import RANKED_ITEMS_EXPR, LIST_LENGTH, POOL_SIZE
from affinity.operators.recommenders import (
    build_embedding_lists,
    pagerank_lists,
    run_user_pagerank,
    train_walk_embeddings,
)
from affinity.operators.sampling import SEED, select_fold, split_by_chance
from affinity.operators.skew import collect_sorted_lists
from affinity.plans.graphs import (
    checked_source,
    report_weight_sums,
    reported_scores,
    symmetric_scores,
)
from affinity.plans.preparation import (
    FOLDS,
    extract_active_reviews,
    extract_ratings,
    run_k_core_with_report,
)
from affinity.plans.recommending import LIST_ORDER, hybrid_lists, report_metrics
from affinity.reporting import report_rows
from affinity.sources.files import get_input_fingerprint, require_disjoint_paths
from affinity.sources.stages import StageStore
from affinity.sources.tables import export_json


def prepare(
    spark: SparkSession,
    raw: str,
    base: str,
    min_rows: int = 5,
    k: int = 2,
    rounds: int | None = 10,
    stop_after: Literal["cleaned", "core", "encoded"] = "encoded",
) -> DataFrame:
    """Clean full reviews, apply a k-core filter and encode ids, as stages ``cleaned``, ``core`` and ``encoded``."""
    require_disjoint_paths(spark, base, raw)
    stages = StageStore(spark, base)
    fingerprint = get_input_fingerprint(spark, raw)
    cleaned = stages.run(
        "cleaned",
        lambda: extract_active_reviews(spark, raw, min_rows),
        raw=fingerprint,
        min_rows=min_rows,
    )
    if stop_after == "cleaned":
        return cleaned
    core = stages.run(
        "core",
        lambda: run_k_core_with_report(cleaned, k, rounds),
        ["cleaned"],
        k=k,
        rounds=rounds,
    )
    if stop_after == "core":
        return core
    return stages.run("encoded", lambda: encode_ids(core, "frequency"), ["core"])


def prepare_graph(
    spark: SparkSession, raw: str, base: str, k: int = 2, rounds: int | None = 10
) -> DataFrame:
    """Build ``vertices`` and ``edges`` from plain ratings after cleaning, k-core filtering and alphabetical encoding.

    Vertices include their text keys, so ranking needs only the stored graph.
    """
    stages = StageStore(spark, base)
    cleaned = _run_ratings_stage(stages, raw)
    report_rows("cleaned", dataset_counts(cleaned))
    report_rows("cleaned column", column_summary(cleaned))
    core = stages.run(
        "core",
        lambda: run_k_core_with_report(cleaned, k, rounds),
        ["cleaned"],
        k=k,
        rounds=rounds,
    )
    encoded = stages.run("encoded", lambda: _encode_alphabetically(core), ["core"])

    offset = get_item_offset(encoded)
    vertices_expr = f"stack(2, user_id, 'user', reviewer_id, item_id + {offset}L, 'item', asin) AS (vertex_id, kind, text_key)"
    stages.run(
        "edges",
        lambda: build_pagerank_graph(encoded, offset, distinct=False).edges,
        ["encoded"],
    )
    return stages.run(
        "vertices", lambda: encoded.selectExpr(vertices_expr).distinct(), ["encoded"]
    )


def rank_vertices(
    spark: SparkSession,
    base: str,
    source: int = DEFAULT_SOURCE,
    restart: float = RESTART_PROBABILITY,
    rounds: int = 10,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Compute one user's personalized PageRank for every vertex of the graph from :func:`prepare_graph`."""
    graph = _read_prepared_graph(spark, base)
    return reported_scores(
        personalized_pagerank(
            graph, checked_source(graph, source), restart, rounds, tolerance
        )
    )


def rank_products(
    spark: SparkSession,
    base: str,
    source: int = DEFAULT_SOURCE,
    restart: float = RESTART_PROBABILITY,
    rounds: int = 20,
    tolerance: float = 1e-6,
    list_length: int = 10,
) -> DataFrame:
    """Return one user's top product ASINs by PageRank on the symmetrized graph from :func:`prepare_graph`."""
    graph = _read_prepared_graph(spark, base)
    report_weight_sums(graph)
    source_id = checked_source(graph, source)
    reviewer_id = (
        graph.vertices.where(F.col("vertex_id") == source_id)
        .select("text_key")
        .scalar()
    )
    top_items = get_top_items(
        symmetric_scores(graph, source_id, restart, rounds, tolerance), list_length
    )
    return top_items.withColumn("reviewer_id", reviewer_id).selectExpr(
        "reviewer_id", "rank_pos", "text_key AS asin", "score"
    )


def hybrid_experiment(
    spark: SparkSession,
    raw: str,
    base: str,
    k: int = LIST_LENGTH,
    test_share: float = 0.2,
    seed: int = SEED,
    restart: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Build PageRank recommendations from raw files, rerank them by hybrid score and report metrics for both."""
    stages = StageStore(spark, base)
    encoded = prepare(spark, raw, base)
    train, test = _run_split_stages(stages, encoded, test_share, seed)
    offset = get_item_offset(encoded)
    graph = _run_graph_stages(stages, "train", train, offset)
    _run_graph_stages(stages, "test", test, offset)

    pagerank_lists = _run_pagerank_stage(
        stages, "train", graph, offset, train, test, k, restart
    )
    blended_lists = stages.run(
        "hybrid_lists",
        lambda: hybrid_lists(pagerank_lists, train, k),
        ["pagerank_lists"],
    )
    report_metrics({"pagerank": pagerank_lists, "hybrid": blended_lists}, test, k)
    return _build_user_results(
        encoded, test, ppr_items=pagerank_lists, hybrid_items=blended_lists
    )


def embedding_experiment(
    spark: SparkSession,
    raw: str,
    base: str,
    k: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Build recommendations from raw files using random walk embeddings and report their metrics."""
    stages = StageStore(spark, base)
    encoded = prepare(spark, raw, base)
    train, test = _run_split_stages(stages, encoded, test_share, seed)
    vectors = stages.run("vectors", lambda: train_walk_embeddings(train), ["train"])
    recommendations = stages.run(
        "embedding_lists",
        lambda: build_embedding_lists(vectors, train, k, pool_size),
        ["vectors"],
        k=k,
        pool_size=pool_size,
    )
    report_rows(
        "metrics of users with a hit",
        compute_hit_user_metrics(recommendations, test, k),
    )
    return _build_user_results(encoded, test, recommended_items=recommendations)


def split_first_experiment(
    spark: SparkSession,
    raw: str,
    base: str,
    k: int = LIST_LENGTH,
    core_k: int = 5,
    core_rounds: int | None = 10,
    test_share: float = 0.2,
    seed: int = SEED,
    restart: float = RESTART_PROBABILITY,
) -> DataFrame:
    """Evaluate PageRank, splitting before k-core filtering so that the filter can't make the test set easier."""
    stages = StageStore(spark, base)
    cleaned = _run_ratings_stage(stages, raw)
    encoded = stages.run(
        "encoded", lambda: _encode_alphabetically(cleaned), ["cleaned"]
    )
    train, test = _run_split_stages(stages, encoded, test_share, seed)
    core = stages.run(
        "train_core",
        lambda: run_k_core_with_report(train, core_k, core_rounds),
        ["train"],
        k=core_k,
        rounds=core_rounds,
    )
    offset = get_item_offset(encoded)
    graph = _run_graph_stages(stages, "train_core", core, offset)

    recommendations = _run_pagerank_stage(
        stages, "train_core", graph, offset, train, test, k, restart
    )
    export_json(recommendations, stages.folder("recommendations"), LIST_ORDER)
    report_metrics({"pagerank": recommendations}, test, k)
    user_results = _build_user_results(encoded, test, ppr_items=recommendations).join(
        core.groupBy("user_id").count(), "user_id", "left"
    )
    return user_results.selectExpr(
        "user_id",
        "reviewer_id",
        "row_count",
        "test_items",
        "coalesce(count, 0) AS core_rows",
        "ppr_items",
        "hits",
    )


def _run_ratings_stage(stages: StageStore, raw: str) -> DataFrame:
    require_disjoint_paths(stages.spark, stages.base, raw)
    return stages.run(
        "cleaned",
        lambda: extract_ratings(stages.spark, raw),
        raw=get_input_fingerprint(stages.spark, raw),
    )


def _encode_alphabetically(ratings: DataFrame) -> DataFrame:
    return encode_ids(ratings, "alphabetical").withColumnsRenamed(VALUE_COLUMN_RENAMES)


def _read_prepared_graph(spark: SparkSession, base: str) -> Graph:
    stages = StageStore(spark, base)
    return Graph(stages.read("vertices"), stages.read("edges"))


def _run_split_stages(
    stages: StageStore, encoded: DataFrame, test_share: float, seed: int
) -> list[DataFrame]:
    get_split = cache(lambda: split_by_chance(encoded, test_share, seed))
    return [
        stages.run(
            fold,
            lambda fold=fold: select_fold(get_split(), fold),
            ["encoded"],
            test_share=test_share,
            seed=seed,
        )
        for fold in FOLDS
    ]


def _run_graph_stages(
    stages: StageStore, input_stage: str, ratings: DataFrame, offset: int
) -> Graph:
    graph = build_pagerank_graph(ratings, offset)
    return Graph(
        stages.run(
            f"graph/{input_stage}/vertices", lambda: graph.vertices, [input_stage]
        ),
        stages.run(f"graph/{input_stage}/edges", lambda: graph.edges, [input_stage]),
    )


def _run_pagerank_stage(
    stages: StageStore,
    graph_name: str,
    graph: Graph,
    offset: int,
    train: DataFrame,
    test: DataFrame,
    k: int,
    restart: float,
) -> DataFrame:
    def build_recommendations() -> DataFrame:
        scores = run_user_pagerank(graph.edges, test, offset, restart=restart).after(
            kind="item"
        )
        return pagerank_lists(scores, offset, train, k)

    recommendations = stages.run(
        "pagerank_lists",
        build_recommendations,
        [f"graph/{graph_name}/edges", "test"],
        k=k,
        restart=restart,
    )
    report_rows("overlap", check_user_overlap(recommendations, test))
    return recommendations


def _build_user_results(
    encoded: DataFrame, test: DataFrame, **recommendations: DataFrame
) -> DataFrame:
    """Return one row per user with their test items, each named recommendation list, and the last list's `hits`."""
    users = encoded.groupBy("user_id", "reviewer_id").agg(
        *alias_exprs(row_count="count(*)")
    )
    hits = list(recommendations.values())[-1].join(
        test.select(*ID_KEYS).distinct(), list(ID_KEYS), "left_semi"
    )
    users = users.join(
        hits.groupBy("user_id").agg(*alias_exprs(hits="count(*)")), "user_id", "left"
    )
    for name, rows in recommendations.items():
        users = users.join(
            rows.groupBy("user_id").agg(*alias_exprs(**{name: RANKED_ITEMS_EXPR})),
            "user_id",
            "left",
        )
    # Join test_items last: it is the only unbounded array, and nothing is computed from it.
    users = users.join(
        collect_sorted_lists(test, "user_id", "item_id", "test_items"),
        "user_id",
        "left",
    )
    array_exprs = (
        f"coalesce({name}, array()) AS {name}"
        for name in ("test_items", *recommendations)
    )
    return users.selectExpr(
        "user_id",
        "reviewer_id",
        "row_count",
        *array_exprs,
        "int(coalesce(hits, 0)) AS hits",
    )
