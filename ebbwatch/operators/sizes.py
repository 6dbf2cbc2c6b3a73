"""Broadcast join decisions based on measured table size.

Spark's size estimate for a derived table can be off by orders of magnitude, and adaptive query
execution only gets the actual size after it has also shuffled the other side of the join.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    lit,
    octet_length,
    struct,
    transform,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ebbwatch.functions.columns import total
from ebbwatch.sources.storage import checkpoint

BROADCAST_BYTES = 64 * 2**20

_HASH_ENTRY_BYTES = 64


def estimate_hash_table_bytes(df: DataFrame) -> int:
    """Estimate a materialized DataFrame's size as a join hash table by summing its row sizes."""
    row_bytes = _HASH_ENTRY_BYTES + _estimate_value_bytes(struct("*"), df.schema)
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def is_broadcastable(df: DataFrame) -> bool:
    return estimate_hash_table_bytes(df) <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and add a broadcast hint if it fits within `BROADCAST_BYTES`."""
    df = checkpoint(df)
    return broadcast(df) if is_broadcastable(df) else df


def make_key_prefilter(rows: DataFrame, key: str) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that prefilters a DataFrame to the keys in the materialized `rows`.

    This is only an optimization and never shuffles: if the keys are too large to broadcast, the
    transform is a no-op.
    """
    keys = rows.select(key)
    if not is_broadcastable(keys):
        return lambda df: df
    return lambda df: df.join(broadcast(keys), key, "semi")


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return 8 + total(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    if isinstance(data_type, StringType | BinaryType):
        return 16 + zeroifnull(octet_length(value))
    if isinstance(data_type, ArrayType):
        item_bytes = transform(
            value, lambda item: _estimate_value_bytes(item, data_type.elementType)
        )
        return 16 + zeroifnull(
            aggregate(item_bytes, lit(0).cast("bigint"), lambda acc, x: acc + x)
        )
    if isinstance(data_type, MapType):
        return 16 + 8 * zeroifnull(octet_length(value.cast("string")))
    return lit(8)
