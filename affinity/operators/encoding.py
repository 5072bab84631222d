"""Dictionary encoding of user and item text keys as integer ids.

A dictionary maps each (`kind`, `text_key`) to an `id`. It is a regular DataFrame and is only
broadcast after its row count has been checked.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.expressions import alias_exprs
from affinity.lineage import checkpoint
from affinity.operators.degrees import (
    ID_KEYS,
    VERTEX_KINDS,
    TEXT_KEYS,
    compute_degrees,
    get_key_columns,
)
from affinity.operators.numbering import number_rows
from affinity.operators.skew import SortOrder, join_lookup_table, with_join_hint_by_key

IdOrder = Literal["frequency", "alphabetical", "arbitrary"]


def build_dictionary(df: DataFrame, order: IdOrder = "frequency") -> DataFrame:
    """Assign integer ids to the users and items in `df`, numbering each kind separately.

    'frequency' starts at 0 and sorts by descending row count, breaking ties by key. 'alphabetical'
    starts at 1 and sorts by code point. 'arbitrary' avoids a global sort but leaves gaps in the ids.
    """
    keys = compute_degrees(df).withColumnRenamed("key", "text_key")
    if order == "frequency":
        return _assign_ids(keys, _frequency_order(), dict.fromkeys(VERTEX_KINDS, 0))
    if order == "alphabetical":
        return _assign_ids(
            keys.drop("degree"), ["text_key"], dict.fromkeys(VERTEX_KINDS, 1)
        )
    if order == "arbitrary":
        sorted_keys = keys.sortWithinPartitions("kind", "text_key")
        return checkpoint(
            sorted_keys.selectExpr(
                "kind", "text_key", "monotonically_increasing_id() AS id"
            )
        )
    raise ValueError(f"unknown id order {order!r}")


def build_new_entries(dictionary: DataFrame, df: DataFrame) -> DataFrame:
    """Build entries for keys in `df` missing from `dictionary`, assigning the next ids by descending frequency."""
    keys = compute_degrees(df).withColumnRenamed("key", "text_key")
    new_keys = keys.join(dictionary, ["kind", "text_key"], "left_anti")
    next_ids = dict(
        dictionary.groupBy("kind").agg(*alias_exprs(next_id="max(id) + 1")).collect()
    )
    return _assign_ids(
        new_keys, _frequency_order(), dict.fromkeys(VERTEX_KINDS, 0) | next_ids
    )


def attach_ids(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add `user_id` and `item_id`, keeping the text keys as `reviewer_id` and `asin`."""
    df = df.withColumnsRenamed(dict(zip(get_key_columns(df), TEXT_KEYS)))
    for kind, text_key, id_column in zip(VERTEX_KINDS, TEXT_KEYS, ID_KEYS):
        id_lookup = dictionary.where(f"kind = '{kind}'").selectExpr(
            f"text_key AS {text_key}", f"id AS {id_column}"
        )
        df = join_lookup_table(df, with_join_hint_by_key(id_lookup, text_key), text_key)
    return df


def encode_ids(df: DataFrame, order: IdOrder = "frequency") -> DataFrame:
    """Build a dictionary from `df` and add the id columns; see :func:`build_dictionary`."""
    return attach_ids(df, build_dictionary(df, order))


def _frequency_order() -> SortOrder:
    return [F.desc("degree"), "text_key"]


def _assign_ids(
    keys: DataFrame, order: SortOrder, start_ids: dict[str, int]
) -> DataFrame:
    # Number both kinds with a single sort. Items sort first, so user positions are offset by the item count.
    numbered = number_rows(keys, ["kind", *order], "position")
    item_count = numbered.where("kind = 'item'").count()
    offset_expr = (
        f"IF(kind = 'item', {start_ids['item']}L, {start_ids['user'] - item_count}L)"
    )
    return numbered.selectExpr("kind", "text_key", f"position + {offset_expr} AS id")
