"""Main-text extraction from web pages, using per-host consensus on the article's DOM path.

A single page is unreliable because its comments may be longer than its article. Pages on a host share templates,
so each page votes for the path of its top-ranked container, and text is then extracted from the consensus paths.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.lineage import checkpoint, checkpoint_measured
from affinity.llm.documents import make_text_udf, to_struct_array, text_or_empty
from affinity.llm.html_page import Page
from affinity.operators.skew import join_lookup_table, with_join_hint

HOST_PATTERN = (
    r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def extract_main_text(pages_df: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Extract the article from each page (`page_id`, `url`, `html`), without menus, ads, comments or other boilerplate.

    Uses the host's most-voted path from :func:`find_consensus_paths` that has text on the page, falling back to
    the page's top-ranked container. HTML entities are decoded, whitespace within a block collapses to one space, and
    blocks are joined with newlines. Null or empty HTML gives empty text; there is no limit on page size or depth.
    Pages without a host skip consensus. Duplicate rows each vote and produce a row; other columns are ignored.

    Returns `page_id`, `url`, `text`, the selected `path` and a `by_consensus` flag for each row.
    """
    consensus_df = find_consensus_paths(pages_df, min_share).select(
        "host", F.struct(-F.col("votes"), "path_id").alias("winner")
    )
    host_paths_df = consensus_df.groupBy("host").agg(
        F.sort_array(F.collect_list("winner")).getField("path_id").alias("paths")
    )
    host_paths_df, metrics = checkpoint_measured(
        host_paths_df, values="sum(size(paths) + 8 + octet_length(host) DIV 8)"
    )
    extracted_col = make_text_udf(
        _extract_texts, "text string, path string, by_consensus boolean"
    )(F.col("html"), "paths")
    joined_df = join_lookup_table(
        _with_host(pages_df),
        with_join_hint(host_paths_df, metrics["values"] or 0),
        "host",
        "left",
    )
    return joined_df.select("page_id", "url", extracted_col.alias("main")).select(
        "page_id", "url", "main.*"
    )


def find_consensus_paths(pages_df: DataFrame, min_share: float = 0.1) -> DataFrame:
    """For each `host`, return every `path` and `path_id` with at least two `votes` and `min_share` of its total."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    vote_col = make_text_udf(_vote_for_paths, "path_id bigint, path string")(
        F.col("html")
    )
    votes_df = (
        _with_host(pages_df)
        .where("host != ''")
        .select("host", vote_col.alias("vote"))
        .select("host", "vote.*")
    )
    vote_counts_df = (
        votes_df.where("path IS NOT NULL")
        .groupBy("host", "path_id", "path")
        .agg(F.count("*").alias("votes"))
    )
    vote_counts_df = checkpoint(vote_counts_df)
    host_totals_df = vote_counts_df.groupBy("host").agg(F.sum("votes").alias("turnout"))
    candidates_df = join_lookup_table(
        vote_counts_df.where("votes > 1"), host_totals_df, "host"
    )
    return candidates_df.where(F.col("votes") >= min_share * F.col("turnout")).drop(
        "turnout"
    )


def _with_host(pages_df: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract(text_or_empty("url"), HOST_PATTERN, 1))
    return pages_df.select(
        "page_id",
        "url",
        host.alias("host"),
        F.make_valid_utf8(text_or_empty("html")).alias("html"),
    )


def _vote_for_paths(sources: pa.Array) -> pa.Array:
    votes = []
    for source in sources.to_pylist():
        top_container = next(iter(Page(source.decode()).containers), None)
        votes.append(
            (top_container.path_id, top_container.path)
            if top_container
            else (None, None)
        )
    return pa.array(votes, pa.struct({"path_id": pa.int64(), "path": pa.string()}))


def _extract_texts(sources: pa.Array, winners: pa.Array) -> pa.Array:
    texts, paths, consensus_flags = [], [], []
    for source, path_ids in zip(sources.to_pylist(), winners.to_pylist()):
        page = Page(source.decode())
        matches = [
            container
            for path_id in path_ids or ()
            for container in page.containers
            if container.path_id == path_id
        ]
        selected = next(iter(matches or page.containers), None)
        texts.append(page.text_of(selected) if selected else "")
        paths.append(selected and selected.path)
        consensus_flags.append(bool(matches))
    return to_struct_array(
        text=pa.array(texts, pa.string()),
        path=pa.array(paths, pa.string()),
        by_consensus=pa.array(consensus_flags),
    )
