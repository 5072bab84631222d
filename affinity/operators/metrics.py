"""Precision, recall and average precision of recommendations against held-out ratings.

A hit is a recommended item that appears in the user's holdout rows. Hits are found by joining on
user and item, so a user's held-out items never need to be collected into a single row.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame

from affinity.functions.expressions import alias_exprs
from affinity.operators.degrees import ID_KEYS, count_pairs
from affinity.operators.ranking import RANKED_ITEMS_EXPR, LIST_LENGTH
from affinity.operators.skew import collect_sorted_lists
from affinity.sources.tables import create_local_df

# Denominator for recall and average precision: a user's holdout row count or distinct item count.
TruthSize = Literal["truth_rows", "truth_items"]


def build_ground_truth(holdout: DataFrame) -> DataFrame:
    """Collect each user's held-out items into sorted arrays, with and without duplicates. Row size is unbounded."""
    actual_items = collect_sorted_lists(holdout, "user_id", "item_id", "actual_items")
    distinct_items = collect_sorted_lists(
        holdout.select(*ID_KEYS).distinct(), "user_id", "item_id", "distinct_items"
    )
    return actual_items.join(distinct_items.hint("merge"), "user_id").selectExpr(
        "*", "bigint(size(actual_items)) AS truth_rows"
    )


def match_ground_truth(
    recommendations: DataFrame, holdout: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return `pred_items`, `hit_positions` and ground truth counts for users present in both inputs.

    `group_columns` distinguishes multiple recommendation lists for the same user.
    """
    ground_truth = count_pairs(holdout)
    truth_counts = ground_truth.groupBy("user_id").agg(
        *alias_exprs(truth_rows="sum(rows)", truth_items="count(*)")
    )
    agg_exprs = alias_exprs(
        pred_items=RANKED_ITEMS_EXPR,
        hit_positions="sort_array(collect_list(IF(rows > 0, rank_pos, NULL)))",
    )
    joined = recommendations.select(*group_columns, *ID_KEYS, "rank_pos").join(
        ground_truth, list(ID_KEYS), "left"
    )
    return (
        joined.groupBy(*group_columns, "user_id")
        .agg(*agg_exprs)
        .join(truth_counts, "user_id")
    )


def score_users(
    matches: DataFrame,
    k: int | str = LIST_LENGTH,
    recall_over: TruthSize = "truth_rows",
    ap_over: TruthSize = "truth_rows",
) -> DataFrame:
    """Add `hits`, `precision_at_<k>`, `recall_at_<k>` and `ap_at_<k>`. `k` is an integer or a column name."""
    hits_expr = f"filter(hit_positions, p -> p <= {k})"
    precision_sum_expr = f"aggregate(transform({hits_expr}, (p, i) -> (i + 1) / p), 0D, (total, x) -> total + x)"
    return matches.selectExpr(
        "*",
        f"size({hits_expr}) AS hits",
        f"size({hits_expr}) / {k} AS precision_at_{k}",
        f"size({hits_expr}) / {recall_over} AS recall_at_{k}",
        f"{precision_sum_expr} / least({ap_over}, {k}) AS ap_at_{k}",
    )


def average_user_scores(
    user_scores: DataFrame,
    k: int | str = LIST_LENGTH,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Return `user_count` and the mean :func:`score_users` metrics, overall or per row of `settings`."""
    agg_exprs = alias_exprs(
        user_count="count(user_id)",
        **{
            f"precision_at_{k}": f"avg(precision_at_{k})",
            f"recall_at_{k}": f"avg(recall_at_{k})",
            f"map_at_{k}": f"avg(ap_at_{k})",
        },
    )
    if settings is None:
        return user_scores.agg(*agg_exprs)
    return (
        user_scores.unionByName(settings, allowMissingColumns=True)
        .groupBy(*settings.columns)
        .agg(*agg_exprs)
    )


def compute_ranking_metrics(
    recommendations: DataFrame,
    holdout: DataFrame,
    k: int = LIST_LENGTH,
    settings: DataFrame | None = None,
) -> DataFrame:
    """Average the metrics over users with both recommendations and holdout rows. Users with no hits score 0.

    If `recommendations` contains several variants, `settings` has one row of identifying columns for each.
    """
    group_columns = [] if settings is None else settings.columns
    return average_user_scores(
        score_users(match_ground_truth(recommendations, holdout, group_columns), k),
        k,
        settings,
    )


def compute_hit_user_metrics(
    recommendations: DataFrame,
    holdout: DataFrame,
    k: int = LIST_LENGTH,
    min_truth_rows: Sequence[int] = (1, 3),
) -> DataFrame:
    """Average the metrics over users with at least one hit, for each minimum holdout row count.

    Recall uses distinct items as its denominator. Excluding users with no hits inflates the
    metrics, so they are not comparable with those of :func:`compute_ranking_metrics`.
    """
    user_scores = score_users(
        match_ground_truth(recommendations, holdout), k, recall_over="truth_items"
    ).where("hits > 0")
    expanded_scores, thresholds = _expand_by_values(
        user_scores, "min_truth_rows", min_truth_rows
    )
    return average_user_scores(
        expanded_scores.where("truth_rows >= min_truth_rows"), k, thresholds
    )


def compute_metrics_by_cutoff(
    recommendations: DataFrame, holdout: DataFrame, max_k: int = 10
) -> DataFrame:
    """Compute mean metrics for each cutoff `k` up to `max_k`, relative to distinct held-out items."""
    matches, cutoffs = _expand_by_values(
        match_ground_truth(recommendations, holdout), "k", range(1, max_k + 1)
    )
    return average_user_scores(
        score_users(matches, "k", "truth_items", "truth_items"), "k", cutoffs
    )


def compare_lists(
    recommendations: DataFrame,
    holdout: DataFrame,
    settings: DataFrame,
    k: int = LIST_LENGTH,
) -> DataFrame:
    """Compare variants by :func:`compute_ranking_metrics`, averaged over all users in `holdout`.

    Users without recommendations score 0, so a variant cannot benefit from skipping hard cases.
    `is_best` flags the variant with the highest mean average precision.
    """
    test_user_count = holdout.select("user_id").distinct().count()
    metric_columns = [f"{metric}_at_{k}" for metric in ("precision", "recall", "map")]
    overall_metrics = compute_ranking_metrics(
        recommendations, holdout, k, settings
    ).selectExpr(
        *settings.columns,
        f"{test_user_count}L AS test_users",
        "user_count AS served_users",
        *(
            f"try_divide(coalesce({column} * user_count, 0D), {test_user_count}L) AS {column}"
            for column in metric_columns
        ),
    )
    order_by = ", ".join([f"map_at_{k} DESC", *settings.columns])
    return overall_metrics.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) = 1 AS is_best"
    )


def check_user_overlap(recommendations: DataFrame, holdout: DataFrame) -> DataFrame:
    """Return one row of recommendation and user counts. `passed` is true if any user appears in both inputs."""
    combined = recommendations.selectExpr("user_id", "true AS recommended").union(
        holdout.selectExpr("user_id", "false")
    )
    user_stats = combined.groupBy("user_id").agg(
        *alias_exprs(listed="count_if(recommended)", tested="bool_or(NOT recommended)")
    )
    return user_stats.selectExpr(
        "coalesce(sum(listed), 0) AS recommendation_count",
        "count_if(listed > 0) AS recommended_users",
        "count_if(tested) AS truth_users",
        "count_if(tested AND listed > 0) AS shared_users",
        "count_if(tested AND listed > 0) > 0 AS passed",
    )


def _expand_by_values(
    df: DataFrame, output_column: str, values: Sequence[int]
) -> tuple[DataFrame, DataFrame]:
    """Return `df` with each row repeated once per value, and a settings DataFrame of the values."""
    exploded = df.selectExpr(
        "*", f"explode(array({', '.join(map(str, values))})) AS {output_column}"
    )
    return exploded, create_local_df(
        df.sparkSession, [[value] for value in values], f"{output_column} int"
    )
