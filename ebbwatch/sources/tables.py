"""Parquet table I/O with schema validation on read and overwrite protection on write."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ebbwatch.sources import schemas, storage
from ebbwatch.sources.versions import SnapshotTable

Result = TypeVar("Result")

# Parquet page row limit for sorted tables. A key lookup has to read a full page.
ROWS_PER_PAGE = 1000


class MissingColumnError(ValueError):
    """Raised when an input is missing columns declared in its schema."""


def require_input(spark: SparkSession, path: str) -> None:
    if not storage.matching_paths(spark, path):
        raise FileNotFoundError(f"Input {path} does not exist.")


def require_columns(path: str, actual: Iterable[str], expected: Iterable[str]) -> None:
    missing = sorted(set(expected) - set(actual))
    if missing:
        raise MissingColumnError(
            f"Input {path} lacks the columns {', '.join(missing)}."
        )


def check_output_paths(spark: SparkSession, *paths: str, overwrite: bool) -> None:
    """Raise if an output exists and `overwrite` is false. Jobs call this first to fail fast."""
    for path in paths:
        if not overwrite and storage.exists(spark, path):
            raise FileExistsError(
                f"Output {path} exists. Ask to overwrite it, or name another."
            )


@contextmanager
def replacing(spark: SparkSession, path: str, *, overwrite: bool) -> Iterator[str]:
    """Yield the path to write to, using a staging path when overwriting an existing output.

    The existing output stays in place until the write succeeds and is then archived under a hidden
    name, so a failed run or mistyped path cannot lose data.
    """
    check_output_paths(spark, path, overwrite=overwrite)
    if not (overwrite and storage.exists(spark, path)):
        yield path
        return
    staging_path = storage.make_hidden_sibling_path(path, "from")
    yield staging_path
    storage.archive_path(spark, path)
    storage.move(spark, staging_path, path)


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table. If `schema` is given, conform to it and raise on missing columns."""
    require_input(spark, path)
    df = spark.read.parquet(path)
    if schema is None:
        return df
    require_columns(path, df.columns, schema.names)
    return df.to(schema)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table `<data_dir>/<name>.parquet`: a file, directory or `SnapshotTable`."""
    snapshots = SnapshotTable(spark, f"{data_dir}/{name}.parquet")
    path = snapshots.current_folder() if snapshots.exists() else snapshots.path
    return read_parquet(spark, path, schemas.TABLES[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, listing their files concurrently."""
    return run_concurrently(
        spark, [partial(read_table, spark, data_dir, name) for name in names]
    )


def store_table(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> None:
    with replacing(df.sparkSession, path, overwrite=overwrite) as target_path:
        df.write.partitionBy(*partition_by).parquet(target_path)


def write_table(
    df: DataFrame,
    path: str,
    *,
    overwrite: bool = False,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a DataFrame to Parquet and return it read back from `path`."""
    spark = df.sparkSession
    store_table(df, path, overwrite=overwrite, partition_by=partition_by)
    quoted_columns = (f"`{name.replace('`', '``')}`" for name in df.columns)
    return spark.read.schema(df.schema).parquet(path).select(*quoted_columns)


def make_sorted_writer(
    df: DataFrame, key: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a writer that sorts by `key` and uses small pages, so key filters skip most data."""
    partitioned_df = df.repartitionByRange(key, F.hash(*df.columns))
    writer = partitioned_df.sortWithinPartitions(*partition_by, key).write.partitionBy(
        *partition_by
    )
    return writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE)


def write_sorted_copy(df: DataFrame, key: str) -> DataFrame:
    """Return a sorted copy written to shared scratch storage, so key lookups avoid a full scan."""
    scratch_path = storage.make_scratch_path(df.sparkSession, "sorted")
    make_sorted_writer(df, key).parquet(scratch_path)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_path)


def write_partitioned(
    df: DataFrame,
    path: str,
    column: str,
    expected_values: Iterable[str],
    *,
    overwrite: bool = False,
) -> DataFrame:
    """Write a DataFrame partitioned by `column` and return the stored table.

    Any of `expected_values` with no rows gets an empty partition, so each can be read directly.
    """
    stored_df = write_table(df, path, overwrite=overwrite, partition_by=[column])
    for partition_path in (f"{path}/{column}={value}" for value in expected_values):
        if not storage.exists(df.sparkSession, partition_path):
            write_table(df.drop(column).filter("false"), partition_path)
    return stored_df


def write_tables(
    tables: Mapping[str, DataFrame], output_dir: str, *, overwrite: bool = False
) -> dict[str, DataFrame]:
    """Write each DataFrame to `<output_dir>/<name>`, checking all paths before writing any."""
    spark = next(iter(tables.values())).sparkSession
    check_output_paths(
        spark, *(f"{output_dir}/{name}" for name in tables), overwrite=overwrite
    )
    writes = [
        partial(write_table, df, f"{output_dir}/{name}", overwrite=overwrite)
        for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, writes)))


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent steps concurrently so straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
