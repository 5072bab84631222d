"""Upserts into plain Parquet directories."""

import json
from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from affinity.lineage import checkpoint_and_count
from affinity.operators.skew import join_lookup_table
from affinity.sources.files import Location


class KeyedTable:
    """A single-writer, merge-on-read table with one row per key.

    Each upsert writes a new layer, and reads return the latest row per key. Earlier layers are compacted into it only
    if they are at most twice its size, so write cost scales with the batch and the layer count stays low. A manifest
    lists the active layers. Commits alternate between two manifests, so a failure leaves the last version readable.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        manifests = [
            self._manifest_file(slot).read_json() or {"version": 0, "layers": []}
            for slot in (0, 1)
        ]
        self._manifest = max(manifests, key=lambda manifest: manifest["version"])

    def read(self) -> DataFrame:
        layer_dfs = [self._read(layer) for layer in self._manifest["layers"]]
        return (
            self._newest(layer_dfs)
            if layer_dfs
            else self._spark.createDataFrame([], self._schema).limit(0)
        )

    def read_matching(
        self, lookup_df: DataFrame, join_keys: Sequence[str]
    ) -> DataFrame:
        """Return the stored rows that match `lookup_df` on `join_keys` (left semi join)."""
        return join_lookup_table(
            self.read(), lookup_df.select(*join_keys).distinct(), join_keys, "left_semi"
        )

    def upsert(self, updates_df: DataFrame) -> int:
        """Idempotently upsert `updates_df` and return its row count. The input must have one row per key."""
        updates_df, update_count = checkpoint_and_count(updates_df)
        if update_count:
            layers = list(self._manifest["layers"])
            dfs_to_compact = [updates_df]
            total_rows = update_count
            new_layer_id = next(
                layer_id
                for layer_id in count()
                if all(layer["number"] != layer_id for layer in layers)
            )
            while layers and layers[-1]["rows"] <= 2 * total_rows:
                total_rows += layers[-1]["rows"]
                dfs_to_compact.insert(0, self._read(layers.pop()))
            layer = {"number": new_layer_id, "rows": total_rows}
            self._newest(dfs_to_compact).write.mode("overwrite").parquet(
                self._path(layer)
            )
            if len(dfs_to_compact) > 1:
                layer["rows"] = self._read(layer).count()
            self._publish(
                {"version": self._manifest["version"] + 1, "layers": [*layers, layer]}
            )
        return update_count

    def _newest(self, layer_dfs: Sequence[DataFrame]) -> DataFrame:
        """Merge layers ordered from oldest to newest, keeping the latest row per key."""
        merged_df = layer_dfs[-1]
        seen_keys_df = layer_dfs[-1].select(*self._keys)
        for older_df in reversed(layer_dfs[:-1]):
            merged_df = join_lookup_table(
                older_df, seen_keys_df, self._keys, "left_anti"
            ).unionByName(merged_df)
            seen_keys_df = seen_keys_df.union(older_df.select(*self._keys))
        return merged_df

    def _publish(self, manifest: dict) -> None:
        self._manifest_file(manifest["version"] % 2).write_text(json.dumps(manifest))
        self._manifest = manifest

    def _manifest_file(self, slot: int) -> Location:
        return Location(self._spark, f"{self._folder}/manifest-{slot}.json")

    def _path(self, layer: dict) -> str:
        return f"{self._folder}/layer-{layer['number']}"

    def _read(self, layer: dict) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(self._path(layer))
