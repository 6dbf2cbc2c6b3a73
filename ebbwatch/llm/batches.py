"""Apply NumPy functions to text columns in size-limited Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.llm.arrays import slice_by_size

# Intermediate arrays use tens of times as much memory as the input text.
BATCH_BYTES = 2**21

# Spark defaults to 64 MB batches, and the JVM and Python hold several copies per task.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 3_900_000


def sized(
    batches: Iterable[pa.RecordBatch], column: str | int, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so `column` holds at most `limit` bytes. Larger values get their own batch."""
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy()
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]
    # Python workers are reused across tasks, and the next task may need this memory for NumPy.
    pa.default_memory_pool().release_unused()


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value of bounded size, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def add_columns(
    rows: DataFrame,
    schema: str,
    compute_fn: Callable[..., Sequence[pa.Array | np.ndarray]],
    input_cols: Sequence[str] = ("text",),
    drop: Sequence[str] = (),
) -> DataFrame:
    """Append the columns in `schema` by applying `compute_fn` to the Arrow arrays of `input_cols`.

    Batches are sized by the first input column. Existing columns with the same name are replaced.
    Evaluation is lazy, so the reduced Arrow batch size stays set on the session.
    """
    rows.sparkSession.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    new_fields = StructType.fromDDL(schema)
    excluded_names = {name.lower() for name in (*new_fields.names, *drop)}
    passthrough_cols = {
        i: name
        for i, name in enumerate(rows.columns)
        if name.lower() not in excluded_names
    }
    input_indices = [rows.columns.index(name) for name in input_cols]
    positional_df = rows.toDF(*(f"column_{i}" for i in range(len(rows.columns))))
    output_schema = StructType(
        [*(positional_df.schema[i] for i in passthrough_cols), *new_fields]
    )

    def transform_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in sized(batches, input_indices[0]):
            computed = compute_fn(*map(batch.column, input_indices))
            yield pa.record_batch(
                [*map(batch.column, passthrough_cols), *computed],
                names=output_schema.names,
            )

    return positional_df.mapInArrow(transform_batches, output_schema).toDF(
        *passthrough_cols.values(), *new_fields.names
    )
