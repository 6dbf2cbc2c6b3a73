"""Spark session setup with defaults tuned for these jobs. The defaults do not affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Checkpoints hold only intermediate results, so Spark can delete them once unreferenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let AQE choose a shuffled hash join over a sort-merge join when partitions are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Use concurrent writers for the few tier partitions to avoid sorting by tier in each task.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A micro-batch overflows the default 100-entry codegen cache, limiting reuse across batches.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The jobs add no session artifacts, so a stream's cloned session can share generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The jobs run unattended, so the Spark UI is opt-in.
    "spark.ui.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session, applying `overrides` on top of `DEFAULT_SPARK_CONF`.

    The master is left to `spark-submit`.
    """
    conf = {**DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName("ebbwatch").config(map=conf).getOrCreate()
