"""Intermediate results in shared storage that survive executor loss and are deleted after use."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm.batches import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING
from ebbwatch.sources import storage

_STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its result is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Rows hold full documents, so Spark's default batch sizes would use hundreds of megabytes.
    ARROW_BATCH_SETTING: str(ARROW_BATCH_BYTES),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(32 * 2**20),
}


def keep(df: DataFrame) -> DataFrame:
    """Checkpoint a result with small rows. It is retained while any DataFrame references it."""
    with _override_spark_conf(df.sparkSession, _STEP_SETTINGS):
        return storage.checkpoint(df)


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize a large result as Parquet in a temporary directory that is deleted on exit."""
    with _override_spark_conf(df.sparkSession, _STEP_SETTINGS):
        with storage.scratch_table(df, **_TABLE_OPTIONS) as materialized_df:
            yield materialized_df


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
