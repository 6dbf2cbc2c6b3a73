"""Backfill job: process each landed delivery independently, from CSV lines to risk tiers."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    left,
    lit,
    regexp_replace,
    right,
    sha2,
    spark_partition_id,
)

from ebbwatch.operators import backfill, landing
from ebbwatch.operators.risk import RiskScorer
from ebbwatch.plans.labels import read_labelled_base
from ebbwatch.sources import storage
from ebbwatch.sources.delivery import Delivery
from ebbwatch.sources.tables import (
    read_table,
    check_output_paths,
    run_concurrently,
    store_table,
)

OUTPUTS = ("quarantine", "clean", "tiers")

_PARTITION = "delivery_key"


def backfill_deliveries(
    lines: DataFrame, clusters: DataFrame, output_dir: str, *, overwrite: bool = False
) -> DataFrame:
    """Write the `OUTPUTS` partitioned by delivery, and return a per-delivery summary.

    Other deliveries in `output_dir` are untouched. Reprocessing an existing delivery requires
    `overwrite` and replaces it entirely.
    """
    spark = lines.sparkSession
    landed = lines.filter(col("file_kind").isin(*Delivery._fields))
    landed = landed.withColumn(
        "delivery", backfill.delivery_from_path(col("file_name"))
    )
    classified = landing.keep_only_rejected_text(landing.classify_lines(landed))
    with _stage_partition_overwrite(
        landed, output_dir, overwrite
    ) as target_dir, storage.scratch_table(classified) as staged_lines:
        rejected = landing.rejected_lines(staged_lines, "delivery")
        steps = [
            lambda: _write_by_delivery(rejected, f"{target_dir}/quarantine"),
            lambda: _clean_and_score(staged_lines, clusters, target_dir),
        ]
        return run_concurrently(spark, steps)[-1]


def _clean_and_score(
    lines: DataFrame, clusters: DataFrame, output_dir: str
) -> DataFrame:
    """Write clean rows and risk tiers from classified lines, and return the delivery summary.

    All three use one scratch table, since reading an output back opens files for every delivery.
    """
    spark = lines.sparkSession
    steps = [lambda: backfill.clean_deliveries(lines), lambda: RiskScorer(clusters)]
    cleaned, scorer = run_concurrently(spark, steps)
    with storage.scratch_table(cleaned) as customers:
        tiers = scorer.score_active(customers)
        steps = [
            lambda: _write_by_delivery(customers, f"{output_dir}/clean"),
            lambda: _write_by_delivery(tiers, f"{output_dir}/tiers", "risk_tier"),
            lambda: storage.checkpoint(
                backfill.summarize_deliveries(lines, customers, tiers)
            ),
        ]
        return run_concurrently(spark, steps)[-1]


def delivery_key() -> Column:
    """Build a readable, unique, path-safe partition value from the delivery name and its hash."""
    sanitized_name = regexp_replace(right("delivery", lit(80)), r"[^\w.-]", "_")
    return concat(sanitized_name, lit("_"), left(sha2("delivery", 256), lit(16)))


def _write_by_delivery(df: DataFrame, path: str, *extra_partition_cols: str) -> None:
    """Write `df` partitioned by delivery and `extra_partition_cols`.

    Range partitioning stops each task from writing a file to every output partition. It yields one
    file per partition plus at most one per task. A large delivery still spans many tasks.
    """
    salt = F.hash(spark_partition_id(), *df.columns)
    repartitioned = df.repartitionByRange("delivery", *extra_partition_cols, salt)
    keyed = repartitioned.withColumn(_PARTITION, delivery_key())
    store_table(keyed, path, partition_by=[_PARTITION, *extra_partition_cols])


@contextmanager
def _stage_partition_overwrite(
    landed: DataFrame, output_dir: str, overwrite: bool
) -> Iterator[str]:
    """Yield the directory to write to.

    If `output_dir` exists, yield a staging directory and move its partitions into place on success.
    """
    spark = landed.sparkSession
    if not storage.exists(spark, output_dir):
        yield output_dir
        return
    keys = landed.select("delivery").distinct().select(delivery_key()).toLocalIterator()
    partitions = [f"{name}/{_PARTITION}={key}" for (key,) in keys for name in OUTPUTS]
    check_output_paths(
        spark,
        *(f"{output_dir}/{partition}" for partition in partitions),
        overwrite=overwrite,
    )
    staging_dir = storage.make_hidden_sibling_path(output_dir, "from")
    yield staging_dir
    for partition in partitions:
        if storage.exists(spark, f"{output_dir}/{partition}"):
            storage.archive_path(spark, f"{output_dir}/{partition}")
        if storage.exists(spark, f"{staging_dir}/{partition}"):
            storage.move(
                spark, f"{staging_dir}/{partition}", f"{output_dir}/{partition}"
            )


def backfill_landed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize lines, customers, revenue and tiers per landed delivery using the base's labels."""
    lines = read_table(spark, data_dir, "csv_lines")
    base = read_labelled_base(spark, data_dir)
    return backfill_deliveries(
        lines, base.clusters, storage.make_scratch_path(spark, "backfill")
    )
