"""Recommenders composed from the other operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from affinity.functions.expressions import (
    VERIFIED_BOOST,
    VOTE_BOOST,
    bigint_literal,
    engagement_weight,
)
from affinity.lineage import checkpoint
from affinity.operators.content import content_scores
from affinity.operators.graph import (
    Graph,
    get_item_offset,
    decode_vertex_ids,
    build_pagerank_graph,
)
from affinity.operators.multi_pagerank import KEEP, ROUNDS, MultiPageRank, score_rows
from affinity.operators.pagerank import (
    DEFAULT_SOURCE,
    RESTART_PROBABILITY,
    choose_source,
    personalized_pagerank,
)
from affinity.operators.ranking import (
    LIST_LENGTH,
    POOL_SIZE,
    descending_score_order,
    prune_candidates,
    drop_seen,
    get_popular_items,
    top_k_unseen,
)
from affinity.operators.retrieval import approximate_best_items, best_items
from affinity.operators.sampling import SEED
from affinity.operators.skew import global_top_k, top_k_per_group
from affinity.operators.skipgram import SkipGram, train_vectors
from affinity.operators.walks import UNIFORM, random_walks

VERTEX_COLUMN_RENAMES = {"user_id": "user_vertex_id", "item_id": "item_vertex_id"}


@dataclass(frozen=True)
class WalkConfig:
    """Settings for the random walk corpus used to train embeddings."""

    weighted: bool = True
    per_vertex: int = 10
    length: int = 20
    seed: int = SEED
    vote_boost: float = VOTE_BOOST
    verified_boost: float = VERIFIED_BOOST

    def draw(self, ratings: DataFrame, offset: int) -> DataFrame:
        weight = (
            engagement_weight(self.vote_boost, self.verified_boost)
            if self.weighted
            else UNIFORM
        )
        return random_walks(
            ratings, offset, weight, self.per_vertex, self.length, self.seed
        )


def recommend_unseen_items(
    ratings: DataFrame, user: int | None = None, k: int = 10, rounds: int = 10
) -> DataFrame:
    """Return one user's top `k` unseen items by unpruned PageRank.

    If `user` is None, uses the default source, falling back to the smallest user id if it doesn't exist.
    Raises ValueError for an unknown `user`.
    """
    offset = get_item_offset(ratings)
    graph = Graph(*map(checkpoint, build_pagerank_graph(ratings, offset)))
    source = choose_source(graph.vertices, DEFAULT_SOURCE if user is None else user)
    if user not in (None, source):
        raise ValueError(f"{user} is not a user of these ratings")
    reachable_items = personalized_pagerank(graph, source, rounds=rounds).scores.where(
        "kind = 'item' AND score > 0"
    )
    scores = reachable_items.selectExpr(
        f"{bigint_literal(source)} AS user_id",
        f"vertex_id - {offset}L AS item_id",
        "score",
    )
    unseen = drop_seen(scores, ratings.where(f"user_id = {bigint_literal(source)}"))
    return global_top_k(unseen, descending_score_order("float(score)", "item_id"), k)


def run_user_pagerank(
    edges: DataFrame,
    users: DataFrame,
    offset: int,
    keep: int = KEEP,
    restart: float = RESTART_PROBABILITY,
) -> MultiPageRank:
    """Return a multi-source PageRank run from every `user_id` in `users` that has an edge."""
    # The id of a user missing from the graph could collide with an item vertex id.
    sources = users.where(f"user_id < {offset}L").selectExpr("user_id AS vertex_id")
    return MultiPageRank(edges, sources, offset, keep, restart)


def pagerank_lists(
    state: DataFrame, offset: int, seen: DataFrame, k: int = LIST_LENGTH
) -> DataFrame:
    """Return each source user's top `k` unseen items from an iteration of :func:`run_user_pagerank`."""
    scores = score_rows(state.where(f"vertex_id >= {offset}L")).selectExpr(
        "source AS user_id", f"vertex_id - {offset}L AS item_id", "score"
    )
    return top_k_unseen(
        prune_candidates(scores, seen, k, "float(score)"), seen, k, "float(score)"
    )


def find_related_items(
    ratings: DataFrame, k: int = LIST_LENGTH, rounds: int = ROUNDS, keep: int = KEEP
) -> DataFrame:
    """Return each item's top `k` related items by personalized PageRank, excluding the item itself."""
    offset = get_item_offset(ratings)
    items = ratings.selectExpr(f"item_id + {offset}L AS vertex_id")
    state = MultiPageRank(
        build_pagerank_graph(ratings, offset).edges, items, offset, keep
    ).after(rounds, "item")
    scores = score_rows(state).selectExpr(
        f"source - {offset}L AS item_id",
        f"vertex_id - {offset}L AS related_item_id",
        "score",
    )
    candidates = scores.where("item_id != related_item_id")
    return top_k_per_group(
        candidates,
        ["item_id"],
        descending_score_order("float(score)", "related_item_id"),
        k,
    )


def prepare_external_candidates(scores: DataFrame, train: DataFrame) -> DataFrame:
    """Add content scores to an external recommender's scored, unseen pairs so they can be blended."""
    return checkpoint(
        content_scores(drop_seen(scores.where("score IS NOT NULL"), train), train)
    )


def train_walk_embeddings(
    ratings: DataFrame,
    walk_config: WalkConfig = WalkConfig(),
    training_config: SkipGram = SkipGram(),
) -> DataFrame:
    """Train an `embedding` per `kind` and `id`, so that vertices co-occurring in walks have similar vectors."""
    offset = get_item_offset(ratings)
    return decode_vertex_ids(
        train_vectors(
            walk_config.draw(ratings, offset), training_config, last_use=True
        ),
        offset,
    )


def build_embedding_lists(
    vectors: DataFrame,
    train: DataFrame,
    k: int = LIST_LENGTH,
    pool_size: int = POOL_SIZE,
) -> DataFrame:
    """Return each user's top `k` unseen items among the most rated, using :func:`train_walk_embeddings` vectors."""
    users = vectors.where("kind = 'user'").selectExpr("id AS user_id", "embedding")
    items = vectors.where("kind = 'item'").selectExpr("id AS item_id", "embedding")
    pool = items.join(get_popular_items(train, pool_size), "item_id", "left_semi")
    return best_items(users, pool, train, k, precision="double")


def decode_vertex_vectors(vectors: DataFrame, vertices: DataFrame) -> DataFrame:
    """Key a model's vertex vectors by `kind` and `id`. Ids above the largest user id in `vertices` are items."""
    offset = get_item_offset(
        vertices.where("kind = 'user'").selectExpr("vertex_id AS user_id")
    )
    return decode_vertex_ids(vectors, offset).where(str(offset > 0))


def retrieve_popular(
    graph: Graph, vectors: DataFrame, k: int = LIST_LENGTH, pool_size: int = POOL_SIZE
) -> DataFrame:
    """Run exact top-k retrieval over the items with the highest in-degree, using stored vertex vectors."""
    users, items, seen = _prepare_retrieval_inputs(graph, vectors)
    item_vertices = graph.vertices.where("kind = 'item'").selectExpr(
        "vertex_id AS item_id"
    )
    in_degrees = (
        seen.groupBy("item_id").count().join(item_vertices, "item_id", "left_semi")
    )
    pool = in_degrees.orderBy(*descending_score_order("count", "item_id")).limit(
        pool_size
    )
    return best_items(
        users, items.join(pool, "item_id", "left_semi"), seen, k
    ).withColumnsRenamed(VERTEX_COLUMN_RENAMES)


def retrieve_from_all_items(
    graph: Graph, vectors: DataFrame, k: int = LIST_LENGTH, recall: float = 0.95
) -> DataFrame:
    """Run approximate top-k retrieval over all items that have a stored vertex vector."""
    users, items, seen = _prepare_retrieval_inputs(
        graph, vectors.where("embedding IS NOT NULL")
    )
    return approximate_best_items(users, items, seen, k, recall).withColumnsRenamed(
        VERTEX_COLUMN_RENAMES
    )


def _prepare_retrieval_inputs(
    graph: Graph, vectors: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame]:
    vertex_vectors = vectors.join(graph.vertices, "vertex_id")
    return (
        vertex_vectors.where("kind = 'user'").selectExpr(
            "vertex_id AS user_id", "embedding"
        ),
        vertex_vectors.where("kind = 'item'").selectExpr(
            "vertex_id AS item_id", "embedding"
        ),
        graph.edges.selectExpr("src AS user_id", "dst AS item_id"),
    )
