"""Hadoop file system helpers and shared checkpoint storage for intermediate results."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

logger = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = locate(spark, path)
    return fs.exists(hadoop_path)


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    fs, hadoop_path = locate(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def create_marker(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = locate(spark, path)
    fs.createNewFile(hadoop_path)


def make_hidden_sibling_path(path: str, label: str) -> str:
    """Return the hidden sibling path `.<name>.<label>-<timestamp>`, which readers ignore."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    return f"{parent}{separator}.{name}.{label}-{datetime.now(UTC):%Y%m%dT%H%M%S.%fZ}"


def move(spark: SparkSession, path: str, target: str) -> None:
    fs, source = locate(spark, path)
    _, destination = locate(spark, target)
    fs.mkdirs(fs.makeQualified(destination).getParent())
    if not fs.rename(source, destination):
        raise OSError(f"Could not move {path} to {target}.")


def archive_path(spark: SparkSession, path: str) -> None:
    """Archive `path` by renaming it to `.<name>.until-<timestamp>` in the same directory."""
    backup_path = make_hidden_sibling_path(path, "until")
    move(spark, path, backup_path)
    logger.info("The earlier %s is kept as %s", path, backup_path)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, only local sessions fall back to a temporary directory. On a cluster,
    that directory would be node-local and its data would be lost with the executor.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ebbwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def make_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(df: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame as Parquet in a scratch directory that is deleted on exit."""
    spark = df.sparkSession
    scratch_dir = make_scratch_path(spark, "scratch")
    try:
        df.write.options(**options).parquet(scratch_dir)
        yield spark.read.schema(df.schema).parquet(scratch_dir)
    finally:
        fs, hadoop_path = locate(spark, scratch_dir)
        fs.delete(hadoop_path, True)
