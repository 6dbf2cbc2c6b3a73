"""Versioned outputs with atomic commits.

Each write attempt gets its own directory, `version=<n>/attempt=<id>`, which becomes visible only
once it contains a commit marker, so partial writes are never read. Nothing is renamed or deleted,
which makes this safe on object stores too. Each output supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.sources import storage

_COMMIT_MARKER = "_FINISHED"
_COMMIT_MARKER_PATTERN = re.compile(rf"(.*/version=(\d+)/attempt=\w+)/{_COMMIT_MARKER}")


class VersionedOutput:
    """A directory of immutable, consecutively numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._known: dict[int, str] = {}

    def finished(self) -> dict[int, str]:
        """Return the directory of each committed version, oldest first.

        Only the first call lists all versions. Later calls just probe for the next version, so
        their cost does not grow over the lifetime of a streaming job.
        """
        versions = self._known or self._find("*")
        while versions and (next_version := self._find(max(versions) + 1)):
            versions = versions | next_version
        self._known = versions
        return versions

    def write_once(self, version: int, write_fn: Callable[[str], object]) -> str:
        """Write `version` with `write_fn` unless already committed, and return its directory."""
        version_dir = self._find(version).get(version)
        if version_dir is None:
            version_dir = f"{self.path}/version={version}/attempt=a{uuid.uuid4().hex}"
            write_fn(version_dir)
            storage.create_marker(self.spark, f"{version_dir}/{_COMMIT_MARKER}")
        return version_dir

    def _find(self, version: int | str) -> dict[int, str]:
        pattern = f"{self.path}/version={version}/attempt=*/{_COMMIT_MARKER}"
        markers = map(
            _COMMIT_MARKER_PATTERN.fullmatch,
            storage.matching_paths(self.spark, pattern),
        )
        return dict(sorted((int(marker[2]), marker[1]) for marker in markers))


class SnapshotTable(VersionedOutput):
    """A table that is replaced atomically, so readers always see one complete snapshot."""

    def exists(self) -> bool:
        """Return whether any write attempt exists, committed or not."""
        return bool(
            storage.matching_paths(self.spark, f"{self.path}/version=0/attempt=*")
        )

    def current_folder(self) -> str:
        versions = self.finished()
        if not versions:
            raise FileNotFoundError(f"Table {self.path} has no finished version.")
        return versions[max(versions)]

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.current_folder())

    def replace(self, df: DataFrame) -> DataFrame:
        """Commit `df`, which may derive from the current version, and return the new version."""
        version_dir = self.write_once(
            max(self.finished(), default=-1) + 1, df.write.parquet
        )
        return self.spark.read.schema(df.schema).parquet(version_dir)
