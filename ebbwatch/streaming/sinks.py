"""Parquet tables with exactly-once micro-batch writes, versioned by batch ID."""

from collections.abc import Callable, Iterable, Sequence
from itertools import takewhile

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.operators.skew import SkewAwareLookup
from ebbwatch.operators.stacking import union_all
from ebbwatch.sources.storage import checkpoint
from ebbwatch.sources.tables import make_sorted_writer
from ebbwatch.sources.versions import VersionedOutput

COMPACTION_INTERVAL = 32
MERGE_EVERY = 8


class AppendTable:
    """A table to which each micro-batch appends rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._versions = VersionedOutput(spark, path)
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._partition_by = partition_by

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a micro-batch unless it is already committed, and return its stored rows."""
        if max(self._versions.finished(), default=batch_id) > batch_id:
            raise RuntimeError(
                f"Table {self._versions.path} is ahead of micro-batch {batch_id}, so the stream's "
                "checkpoint is lost or is another's. Start the job in a new folder."
            )
        writer = self._writer(batch_id, rows.select(self._schema.names))
        return self._read([self._versions.write_once(batch_id, writer.parquet)])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to batch `before` (committed or not)."""
        return self._read(self._folders(before).values())

    def existed_before(self, batch_id: int) -> bool:
        return bool(self._folders(batch_id))

    def _writer(self, batch_id: int, rows: DataFrame) -> DataFrameWriter:
        return rows.write.partitionBy(*self._partition_by)

    def _folders(self, before: int | None) -> dict[int, str]:
        committed = self._versions.finished().items()
        return {
            version: path
            for version, path in committed
            if before is None or version < before
        }

    def _read(
        self, paths: Iterable[str], versions: VersionedOutput | None = None
    ) -> DataFrame:
        paths = list(paths)
        if not paths:
            return self._spark.range(0).to(self._schema)
        reader = self._spark.read.option("basePath", (versions or self._versions).path)
        return reader.schema(self._schema).parquet(*paths).select(self._schema.names)


class HistoryTable(AppendTable):
    """An append table optimized for lookups by `key` from later micro-batches.

    Uses tiered compaction: every `MERGE_EVERY` micro-batches are rewritten as one run sorted by the
    key, every `MERGE_EVERY` runs as a larger run, and so on. Reads use the largest runs, so they
    open few directories regardless of the job's age, and a key filter skips most of each run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str = "feed_id",
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema, partition_by)
        self._key = key
        self._levels = {1: self._versions}

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        stored_df = super().write(batch_id, rows)
        span = MERGE_EVERY
        while (batch_id + 1) % span == 0:
            run_df = self._between(batch_id + 1 - span, batch_id + 1)
            writer = make_sorted_writer(run_df, self._key, self._partition_by)
            self._runs(span).write_once(batch_id // span, writer.parquet)
            span *= MERGE_EVERY
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        return self._between(0, max(self._folders(before), default=-1) + 1)

    def unseen(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """Return the messages whose `feed_id` was not written by an earlier micro-batch."""
        if not self.existed_before(batch_id):
            return messages
        messages = checkpoint(messages)
        keys = SkewAwareLookup(messages.select(self._key).distinct(), self._key)
        return messages.join(
            keys.seek(self.read(before=batch_id), "semi"), "feed_id", "anti"
        )

    def _runs(self, span: int) -> VersionedOutput:
        runs = VersionedOutput(self._spark, f"{self._versions.path}/runs_of_{span}")
        return self._levels.setdefault(span, runs)

    def _between(self, first: int, stop: int) -> DataFrame:
        """Read micro-batches [first, stop) from the largest committed runs that cover them."""
        span, dfs = 1, []
        while span * MERGE_EVERY <= stop - first:
            span *= MERGE_EVERY
        while span:
            committed = self._runs(span).finished()
            run_ids = list(takewhile(committed.get, range(first // span, stop // span)))
            dfs.append(self._read(map(committed.get, run_ids), self._runs(span)))
            first = first + span * len(run_ids)
            span = span // MERGE_EVERY
        return union_all(dfs)


class UpsertTable(AppendTable):
    """A merge-on-read table with one row per key. Each micro-batch writes only the keys it upserts.

    `merge` reduces the rows of several micro-batches to one per key at read time.
    Every `fold_every` micro-batches the table is compacted and sorted by its first column, after
    which reads skip the earlier versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
        fold_every: int = COMPACTION_INTERVAL,
    ):
        super().__init__(spark, path, schema)
        self._merge = merge
        self._fold_every = fold_every

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Upsert `rows`, which must be unique by key."""
        if self._folds(batch_id) and self.existed_before(batch_id):
            existing_df = super().read(before=batch_id)
            rows = self._merge(
                existing_df.unionByName(rows.select(existing_df.columns))
            )
        return super().write(batch_id, rows)

    def read(
        self, before: int | None = None, keys: SkewAwareLookup | None = None
    ) -> DataFrame:
        """Read the merged table. If `keys` is given, filter to those keys before merging."""
        paths = self._folders(before)
        df = self._read(paths.values())
        if keys is not None:
            df = keys.seek(df, "semi")
        return (self._merge(df) if len(paths) > 1 else df).select(self._schema.names)

    def _writer(self, batch_id: int, rows: DataFrame) -> DataFrameWriter:
        is_compacted = batch_id > 0 and self._folds(batch_id)
        return make_sorted_writer(rows, rows.columns[0]) if is_compacted else rows.write

    def _folds(self, batch_id: int) -> bool:
        return batch_id % self._fold_every == 0

    def _folders(self, before: int | None) -> dict[int, str]:
        paths = super()._folders(before)
        last_compaction = max(filter(self._folds, paths), default=0)
        return {
            version: path
            for version, path in paths.items()
            if version >= last_compaction
        }


class SnapshotTable(AppendTable):
    """A small table that each micro-batch replaces with a full snapshot."""

    def _folders(self, before: int | None) -> dict[int, str]:
        return dict(list(super()._folders(before).items())[-1:])
