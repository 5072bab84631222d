"""Materialized pipeline stages that let a long-running job resume after an interruption."""

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from affinity.reporting import report
from affinity.sources.files import Location
from affinity.sources.tables import materialize_parquet


class StageStore:
    """Parquet stage outputs under one base path, each with a commit marker (receipt) written after its data.

    A stage is reused if its marker matches the files in its directory, the requested settings
    and the current versions of its upstream stages. Otherwise it is rebuilt.
    """

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def folder(self, name: str) -> str:
        return f"{self.base}/{name}"

    def run(
        self,
        name: str,
        build: Callable[[], DataFrame],
        upstream_stages: Sequence[str] = (),
        **settings: object,
    ) -> DataFrame:
        """Return a stage's materialized output, calling `build` first if it is missing, incomplete or stale."""
        upstream_versions = {
            stage: self._receipt(stage)["version"] for stage in upstream_stages
        }
        cache_key = json.dumps(
            {"after": upstream_versions, "settings": settings},
            sort_keys=True,
            default=repr,
        )
        marker = self._intact_receipt(name)
        if marker and marker["recipe"] == cache_key:
            stage_df = self._rows(name, marker)
            outcome = "reused"
        else:
            built_df = build()
            self._receipt_file(name).write_text("")
            stage_df = materialize_parquet(built_df, self.folder(name))
            outcome = "written"
            marker = {
                "version": uuid.uuid4().hex,
                "recipe": cache_key,
                "footprint": Location(self.spark, self.folder(name)).footprint(),
                "rows": stage_df.count(),
                "schema": stage_df.schema.jsonValue(),
            }
            self._receipt_file(name).write_text(json.dumps(marker))
        report(
            "stage",
            name=name,
            outcome=outcome,
            rows=marker["rows"],
            schema=stage_df.schema.simpleString(),
        )
        return stage_df

    def read(self, name: str) -> DataFrame:
        """Read the output of a completed stage without requiring its inputs."""
        marker = self._intact_receipt(name)
        if not marker:
            raise FileNotFoundError(f"no finished stage at {self.folder(name)}")
        return self._rows(name, marker)

    def _rows(self, name: str, marker: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(marker["schema"])).parquet(
            self.folder(name)
        )

    def _receipt_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.base}/_receipts/{name}.json")

    def _receipt(self, name: str) -> dict:
        return self._receipt_file(name).read_json()

    def _intact_receipt(self, name: str) -> dict:
        marker = self._receipt(name)
        is_valid = (
            marker
            and marker["footprint"]
            == Location(self.spark, self.folder(name)).footprint()
        )
        return marker if is_valid else {}
