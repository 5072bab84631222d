"""File utilities for any Hadoop-compatible file system available to the Spark session."""

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from affinity.session import new_scratch_dir


class Location:
    """A path or URI, resolved by the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def footprint(self) -> list[int] | None:
        """Return the file count and total bytes under the path, or None if it doesn't exist.

        Modification times are omitted because object stores don't track them for directories.
        """
        if not self.exists():
            return None
        summary = self._system.getContentSummary(self._path)
        return [summary.getFileCount(), summary.getLength()]

    def read_text(self) -> str | None:
        """Return the contents of a small file, or None if it doesn't exist."""
        if not self.exists():
            return None
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> dict:
        """Parse a small JSON file, returning an empty dict if it is missing, truncated or malformed."""
        try:
            return json.loads(self.read_text() or "")
        except json.JSONDecodeError:
            return {}

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def get_input_fingerprint(spark: SparkSession, path: str) -> list:
    """Return the input's URI, file count and a digest of its file paths, sizes and modification times.

    Spark lists the files without reading their contents.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    digest_expr = (
        "string(sum(cast(xxhash64(path, length, modificationTime) AS decimal(20, 0))))"
    )
    return [
        Location(spark, path).uri,
        *files_df.selectExpr("count(*)", digest_expr).first(),
    ]


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory under the checkpoint directory, yield its URI and delete it on exit."""
    scratch_dir = Location(spark, new_scratch_dir(spark, purpose))
    scratch_dir.make_folder()
    try:
        yield scratch_dir.uri
    finally:
        scratch_dir._system.delete(scratch_dir._path, True)


def require_disjoint_paths(
    spark: SparkSession, output_path: str, *protected_paths: str
) -> None:
    """Raise ValueError if `output_path` overlaps a protected path, since writing could delete or corrupt its data."""
    output_uri = Location(spark, output_path).uri.rstrip("/") + "/"
    for protected_path in protected_paths:
        protected_uri = Location(spark, protected_path).uri.rstrip("/") + "/"
        if protected_uri.startswith(output_uri) or output_uri.startswith(protected_uri):
            raise ValueError(f"output {output_path} overlaps {protected_path}")
