"""Pack document pieces into training sequences using best-two-fit bin packing."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from affinity.lineage import checkpoint_measured
from affinity.llm.documents import row_struct
from affinity.operators.numbering import number_rows

PLACEMENT_COLUMNS = ("sequence_id", "offset")


def pack_pieces(
    pieces: DataFrame, capacity: int = 1024, pieces_per_shard: int = 16_384
) -> DataFrame:
    """Assign each piece a `sequence_id` and contiguous `offset`, with a total `length` per sequence up to `capacity`.

    Pieces are ranked by length and distributed round-robin to shards of at most `pieces_per_shard`. Each shard thus
    has the length distribution of the full table, however skewed, and packs as efficiently as the full table would.

    All other columns are preserved. Duplicate rows are packed separately, and ties in length are broken by row hash.
    Empty input gives empty output. Raises ValueError if a length is null or not between 1 and `capacity`.
    """
    rows, metrics = checkpoint_measured(
        pieces.drop(*PLACEMENT_COLUMNS).select(row_struct(), "length"),
        total="count(*)",
        fitting=f"count_if(length BETWEEN 1 AND {capacity})",
    )
    if metrics["fitting"] != metrics["total"]:
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    shard_count = max(1, math.ceil(metrics["total"] / pieces_per_shard))
    ranked = number_rows(
        rows.withColumn("tie", F.xxhash64("row")), ["length", "tie"], "rank"
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("rank")
        bin_ids, offsets = best_two_fit(np.asarray(shard["length"]), capacity)
        shard_id = shard["rank"][0].as_py() % shard_count
        return pa.table(
            {
                "row": shard["row"],
                "sequence_id": bin_ids * shard_count + shard_id,
                "offset": offsets,
            }
        )

    schema = StructType(
        [
            rows.schema["row"],
            *(StructField(name, LongType()) for name in PLACEMENT_COLUMNS),
        ]
    )
    sharded = ranked.select(
        "row", "length", "rank", (F.col("rank") % shard_count).alias("shard")
    )
    return (
        sharded.groupBy("shard")
        .applyInArrow(pack_shard, schema)
        .select("row.*", *PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each `sequence_id` with its pieces' concatenated `ids`, `doc_ids` and `lengths`, in offset order."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("parts")
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    ).alias("ids")
    layout_cols = F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias(
        "lengths"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select("sequence_id", ids, *layout_cols)
    )


def best_two_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each item using best-two-fit (Friesen and Langston, 1991).

    Each bin is filled greedily with the largest item that fits. If space remains, the bin's smallest item is
    replaced by the best-fitting pair of unpacked items, provided that the pair leaves less space unused.
    """
    unpacked = _UnpackedItems(sizes, capacity)
    bin_ids = np.empty(len(sizes), np.int64)
    offsets = np.empty(len(sizes), np.int64)
    bin_id = 0
    while unpacked.largest(capacity):
        items, free_space = [], capacity
        while size := unpacked.largest(free_space):
            items.append(unpacked.take(size))
            free_space -= size
        min_size = int(sizes[items[-1]])
        # Never replace a bin's only item: no remaining item fits alongside it, in this bin or a later one.
        if (
            free_space
            and len(items) > 1
            and sum(pair := unpacked.best_pair(free_space + min_size)) > min_size
        ):
            unpacked.put(items.pop(), min_size)
            items += map(unpacked.take, pair)
        bin_ids[items], offsets[items] = bin_id, np.cumsum(sizes[items]) - sizes[items]
        bin_id += 1
    return bin_ids, offsets


class _UnpackedItems:
    """Unpacked items indexed by size. Bit `s` of `_present` is set if an item of size `s` remains."""

    def __init__(self, sizes: np.ndarray, capacity: int):
        self._items = defaultdict(list)
        self._counts = np.zeros(capacity + 1, np.int64)
        self._present = 1
        for item, size in enumerate(sizes.tolist()):
            self.put(item, size)

    def put(self, item: int, size: int) -> None:
        self._items[size].append(item)
        self._counts[size] += 1
        self._present |= 1 << size

    def take(self, size: int) -> int:
        self._counts[size] -= 1
        if not self._counts[size]:
            self._present ^= 1 << size
        return self._items[size].pop()

    def largest(self, free_space: int) -> int:
        """Return the largest available size that fits in `free_space`, or 0 if none does."""
        return (self._present & (2 << free_space) - 1).bit_length() - 1

    def best_pair(self, free_space: int) -> tuple[int, ...]:
        """Return the sizes of the two items with the largest sum that fits, or an empty tuple if no pair fits."""
        sizes = np.repeat(
            np.arange(free_space), np.minimum(self._counts[:free_space], 2)
        )
        pair_indices = (
            np.minimum(
                np.searchsorted(sizes, free_space - sizes, "right"),
                np.arange(len(sizes)),
            )
            - 1
        )
        totals = (sizes + sizes[pair_indices]) * (pair_indices >= 0)
        if not totals.any():
            return ()
        best_index = totals.argmax()
        return int(sizes[best_index]), int(sizes[pair_indices[best_index]])
