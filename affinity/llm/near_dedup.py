"""Near-duplicate detection using b-bit MinHash, with every match verified against the full shingle sets.

1. Exact duplicates are collapsed into one node.
2. Nodes that share an LSH band are candidates. Buckets with the same smallest node are merged into a `family`,
   so a text is shuffled only once or a few times rather than once per band or candidate pair.
3. Families are partitioned into tiles of bounded size. Each task estimates similarities in its tile from the
   packed signatures, verifies the likely pairs, and emits only a spanning forest.
4. If a family still spans several components, its unresolved nodes (those outside the largest component) are
   compared with every other tile. This covers all remaining candidate pairs, at no cost for connected families.
   If many nodes are unresolved, e.g. due to shared boilerplate, an exact bound first prunes those that can't match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint, checkpoint_and_count, checkpoint_measured
from affinity.llm.components import find_connected_components
from affinity.llm.documents import (
    DOC_KEY,
    MAX_DOC_ID,
    key_columns,
    select_keyed_docs,
    make_text_udf,
    row_struct,
)
from affinity.llm.minhash import SKETCH_SCHEMA, MinHash
from affinity.operators.skew import join_lookup_table, top_k_per_group

NODE_SCHEMA = "struct<doc: bigint, variant: bigint>"
# A text occupies ceil(byte length / SLOT_BYTES) slots in a tile.
SLOT_BYTES = 2048
# Up to this many tiles of unresolved nodes, comparing them directly is cheaper than pruning first.
SMALL_BUCKET_MAX_TILES = 4


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash | None = None, slots_per_tile: int = 1024
) -> DataFrame:
    """Group near duplicates into connected components using `minhash` (default: 5-word shingles, threshold 0.8).

    Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size forms one
    shingle, and a text with no words never matches. The threshold is inclusive. See :mod:`affinity.llm` for other
    edge cases. `slots_per_tile` bounds memory per task and doesn't affect the result.

    Returns `doc_id`, `n_shingles` and `component_id` (the smallest id in the component) for each row.
    """
    groups = _assign_groups(docs, minhash or MinHash(), slots_per_tile)
    component_id = F.when(F.col("root.doc") == MAX_DOC_ID, F.col("doc_id")).otherwise(
        F.col("root.doc")
    )
    return groups.select("doc_id", "n_shingles", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash | None = None, slots_per_tile: int = 1024
) -> DataFrame:
    """Keep the lowest-id row of each :func:`find_near_duplicate_groups` group unchanged, breaking ties by hash."""
    duplicate_keys = (
        _assign_groups(docs, minhash or MinHash(), slots_per_tile)
        .where("own != root")
        .select("own.*")
        .distinct()
    )
    rows = top_k_per_group(
        docs.select(row_struct(), *key_columns()),
        DOC_KEY,
        [F.xxhash64(F.col("row").cast("string"))],
        1,
    )
    return rows.join(duplicate_keys, list(DOC_KEY), "left_anti").select("row.*")


def _assign_groups(docs: DataFrame, minhash: MinHash, slots_per_tile: int) -> DataFrame:
    keyed_docs = select_keyed_docs(docs).withColumn(
        "own", F.struct(*DOC_KEY).cast(NODE_SCHEMA)
    )
    sketches = checkpoint(
        keyed_docs.withColumn(
            "sketch", make_text_udf(minhash.sketch, SKETCH_SCHEMA)(F.col("text"))
        ).select(
            "doc_id",
            "own",
            "sketch.*",
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.least(
                F.ceil(F.octet_length("text") / SLOT_BYTES), F.lit(slots_per_tile)
            ).alias("places"),
        )
    )
    sketch_aggs = (
        F.first(name).alias(name) for name in ("signature", "bands", "places")
    )
    nodes = checkpoint(
        sketches.where("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("own").alias("node"), *sketch_aggs)
    )
    roots = _find_roots(
        nodes, keyed_docs.selectExpr("own AS node", "text"), minhash, slots_per_tile
    )
    with_roots = join_lookup_table(
        join_lookup_table(sketches, nodes.select("digest", "node"), "digest", "left"),
        roots,
        "node",
        "left",
    )
    return with_roots.select(
        "doc_id", "n_shingles", "own", F.coalesce("root", "node", "own").alias("root")
    )


def _find_roots(
    nodes: DataFrame, texts: DataFrame, minhash: MinHash, slots_per_tile: int
) -> DataFrame:
    """Return the component `root` of every `node` that is connected to a smaller node."""

    def find_edges(cells: DataFrame) -> tuple[DataFrame, int]:
        tiles = join_lookup_table(cells, candidates, "node").groupBy("family", "cell")
        return checkpoint_and_count(
            tiles.applyInArrow(
                lambda tile: minhash.link(tile),
                f"node {NODE_SCHEMA}, root {NODE_SCHEMA}",
            )
        )

    members, metrics = checkpoint_measured(
        _build_candidate_buckets(nodes, slots_per_tile), divided="count_if(tiles > 1)"
    )
    signatures = nodes.join(members.select("node").distinct(), "node").select(
        "node", "signature"
    )
    candidates = checkpoint(
        join_lookup_table(texts, signatures, "node").dropDuplicates(["node"])
    )

    # A family's smallest node shares a band with every member, so replicate it to every tile to connect them.
    tile_ids = F.when(
        F.expr("node = family"), F.expr("sequence(0L, tiles - 1)")
    ).otherwise(F.array(_assign_tile("tiles")))
    cells = members.select("family", "node", F.explode(tile_ids).alias("cell"))
    edges, edge_count = find_edges(
        cells.selectExpr("*", "node AS component", "cell AS side")
    )
    roots = find_connected_components(edges, edge_count)
    if not metrics["divided"]:
        return roots
    multi_tile_members = join_lookup_table(
        members.where("tiles > 1"), roots, "node", "left"
    )
    multi_tile_members = checkpoint(
        multi_tile_members.select(
            "family", "node", "places", F.coalesce("root", "node").alias("component")
        )
    )
    layouts, metrics = checkpoint_measured(
        _plan_tile_layouts(multi_tile_members, slots_per_tile),
        stray_tiles="max(stray_tiles)",
    )
    if not metrics["stray_tiles"]:
        return roots
    if metrics["stray_tiles"] > SMALL_BUCKET_MAX_TILES:
        multi_tile_members = checkpoint(
            _filter_linkable_members(multi_tile_members, candidates, minhash)
        )
        layouts = _plan_tile_layouts(multi_tile_members, slots_per_tile)
    new_edges, new_edge_count = find_edges(
        _build_unresolved_tile_pairs(multi_tile_members, layouts)
    )
    return (
        find_connected_components(roots.union(new_edges), edge_count + new_edge_count)
        if new_edge_count
        else roots
    )


def _assign_tile(tile_count_col: str) -> Column:
    return F.pmod(F.xxhash64("family", "node"), F.col(tile_count_col))


def _build_candidate_buckets(nodes: DataFrame, slots_per_tile: int) -> DataFrame:
    """Return one row per `family` and `node`, with the node's slot count (`places`) and the family's tile count."""
    bands = nodes.select("node", "places", F.explode("bands").alias("band"))
    buckets = (
        bands.groupBy("band")
        .agg(F.min("node").alias("family"), F.count("*").alias("size"))
        .where("size > 1")
    )
    members = checkpoint(
        join_lookup_table(bands, buckets, "band")
        .select("family", "node", "places")
        .distinct()
    )
    tile_counts = members.groupBy("family").agg(
        F.ceil(F.sum("places") / slots_per_tile).alias("tiles")
    )
    return join_lookup_table(members, tile_counts, "family")


def _filter_linkable_members(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Keep members that share enough shingles with other components to possibly match another family member."""
    texts = members.select("node", "component").distinct().join(candidates, "node")
    shingles_udf = make_text_udf(minhash.shingles, "array<bigint>")
    shingles = texts.select(
        "node", "component", F.explode(shingles_udf(F.col("text"))).alias("shingle")
    )
    cross_component_flags = shingles.groupBy("shingle").agg(
        (F.min("component") < F.max("component")).alias("crosses")
    )
    by_node = join_lookup_table(shingles, cross_component_flags, "shingle").groupBy(
        "node"
    )
    counts = by_node.agg(*alias_exprs(size="count(*)", shared="count_if(crosses)"))

    def build_threshold_filter(union_size: str) -> str:
        return f"shared * {minhash.threshold.denominator} >= ({union_size}) * {minhash.threshold.numerator}"

    eligible = checkpoint(
        members.join(counts.where(build_threshold_filter("size")), "node")
    )
    min_sizes = eligible.groupBy("family").agg(F.min("size").alias("smallest"))
    return (
        join_lookup_table(eligible, min_sizes, "family")
        .where(build_threshold_filter("smallest + size - shared"))
        .select(*members.columns)
    )


def _plan_tile_layouts(members: DataFrame, slots_per_tile: int) -> DataFrame:
    """Return each multi-component family's `largest` component, with tile counts for it and the unresolved nodes."""
    return (
        members.groupBy("family", "component")
        .agg(F.sum("places").alias("size"))
        .groupBy("family")
        .agg(
            F.max(F.struct("size", "component")).getField("component").alias("largest"),
            F.ceil(F.max("size") / slots_per_tile).alias("largest_tiles"),
            F.ceil((F.sum("size") - F.max("size")) / slots_per_tile).alias(
                "stray_tiles"
            ),
        )
        .where("stray_tiles > 0")
    )


def _build_unresolved_tile_pairs(members: DataFrame, layouts: DataFrame) -> DataFrame:
    """Reassign each family's tiles with unresolved nodes first, and pair each unresolved tile with every tile."""
    is_unresolved = F.col("component") != F.col("largest")
    unresolved_tiles = F.col("stray_tiles")
    tile_id = F.when(is_unresolved, _assign_tile("stray_tiles")).otherwise(
        unresolved_tiles + _assign_tile("largest_tiles")
    )
    paired_tile_ids = F.sequence(
        F.lit(0),
        unresolved_tiles
        + F.when(is_unresolved, F.col("largest_tiles")).otherwise(0)
        - 1,
    )
    tile_pairs = join_lookup_table(members, layouts, "family").select(
        "*", tile_id.alias("side"), F.explode(paired_tile_ids).alias("partner")
    )
    return tile_pairs.select(
        "family",
        "node",
        "component",
        "side",
        F.sort_array(F.array("side", "partner")).alias("cell"),
    )
