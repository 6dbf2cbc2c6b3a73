"""Assign tenures to clusters by range lookup instead of comparing them with every center.

The tenures nearest to a center form a range with bounds `reach_from` and `reach_to`. The ranges of
a segment's clusters cover every integer, so previously unseen tenures are assigned too.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    sequence,
    struct,
    when,
)

from ebbwatch.functions.segments import (
    FAMILIES,
    SEGMENT_KEY,
    SEGMENTS,
    segment_no_from_names,
    segment_no,
)
from ebbwatch.operators.sizes import broadcast_if_small
from ebbwatch.sources import schemas

# Sentinel for open-ended ranges, larger than any tenure that fits in an int.
TENURE_BOUND = 2**32

# Up to this tenure, each month has its own key in a `ClusterIndex`. Longer tenures share one key
# and negative ones share another; within those keys, a range condition selects the entry.
_INDEXED_MONTHS = 240


def with_tenure_bounds(centers: DataFrame) -> DataFrame:
    """Add each center's tenure bounds. Ties between two centers go to the lower `center_id`.

    Among duplicate centers, only the lowest id gets bounds, as no tenure is assigned to the others.
    """
    window_sql = "(PARTITION BY family, segment ORDER BY center, center_id)"
    distinct_center = (
        f"if(center = lag(center) OVER {window_sql}, NULL, struct(center, center_id))"
    )
    neighbours = centers.selectExpr("*", f"{distinct_center} AS own").selectExpr(
        "*",
        f"lag(own) IGNORE NULLS OVER {window_sql} AS below",
        f"lead(own) IGNORE NULLS OVER {window_sql} AS above",
    )
    lower_bound = (
        f"if(below IS NULL, {-TENURE_BOUND}, {_boundary_sql('below', 'own')} + 1)"
    )
    upper_bound = f"if(above IS NULL, {TENURE_BOUND}, {_boundary_sql('own', 'above')})"
    return neighbours.selectExpr(
        *schemas.TENURE_CENTERS.names,
        f"if(own IS NULL, NULL, {lower_bound}) AS reach_from",
        f"if(own IS NULL, NULL, {upper_bound}) AS reach_to",
    )


def _boundary_sql(low: str, high: str) -> str:
    """Build SQL for the highest tenure assigned to the lower of two adjacent centers."""
    midpoint = f"bigint(rint(least(greatest({low}.center / 2 + {high}.center / 2, {-TENURE_BOUND}), {TENURE_BOUND})))"
    sort_keys = [
        f"(abs({midpoint} - {side}.center), {side}.center_id)" for side in (low, high)
    ]
    return f"{midpoint} - if({sort_keys[0]} < {sort_keys[1]}, 0, 1)"


def assign(histogram: DataFrame, bounded_centers: DataFrame) -> DataFrame:
    """Join each tenure histogram row to its nearest center, using `with_tenure_bounds` output."""
    return histogram.join(bounded_centers, SEGMENT_KEY).filter(_in_tenure_bounds())


class ClusterIndex:
    """Lookup table for one value, such as the label, of a customer's cluster in each family.

    The index has about one entry per month of tenure, each holding the values for all segments. A
    single hash lookup therefore assigns a customer in every family, without a shuffle.
    """

    def __init__(self, clusters: DataFrame, name: str, value: Column):
        """Index `value`, evaluated on each row of `clusters` and exposed as `<family>_<name>`."""
        self._entries = broadcast_if_small(_entries(clusters, value))
        self._name = name

    def column(self, family: str) -> Column:
        """Return the column that `place` adds for a family."""
        return col(f"{family}_{self._name}")

    def columns(self) -> list[Column]:
        """Return the columns that `place` adds, in `FAMILIES` order."""
        return [self.column(family) for family in FAMILIES]

    def place(self, customers: DataFrame) -> DataFrame:
        """Add one column per family, null where the customer has no cluster in that family."""
        values = [
            self.value_in(segment_no(family)).alias(f"{family}_{self._name}")
            for family in FAMILIES
        ]
        return self.look_up(customers).select(*customers.columns, *values)

    def look_up(self, df: DataFrame) -> DataFrame:
        """Left join each row to the entry for its `months_subscribed`, for use by `value_in`."""
        join_condition = (
            col("entry_month") == _index_month("months_subscribed")
        ) & _in_tenure_bounds()
        return df.join(self._entries, join_condition, "left")

    def value_in(self, segment: Column | int) -> Column:
        """Return the indexed value for the row's tenure and the given segment number."""
        return get("by_segment", segment)


def _entries(clusters: DataFrame, value: Column) -> DataFrame:
    """Build the index entries: per key, the tenure ranges in which no segment changes cluster.

    Each cluster is split into one interval per key that it overlaps. A single-month key yields one
    entry, and a shared key yields one entry per distinct interval start.
    """
    month = col("entry_month")
    interval = struct(
        segment_no_from_names().alias("segment_no"),
        greatest("reach_from", when(month >= 0, month)).alias("first"),
        col("reach_to").alias("last"),
        value.alias("value"),
    )
    months = sequence(_index_month("reach_from"), _index_month("reach_to"))
    by_segment = f"""
        transform(sequence(0, {len(SEGMENTS) - 1}),
            number -> get(filter(pieces, piece -> piece.segment_no = number), 0).value)"""
    return (
        clusters.filter("reach_from <= reach_to")
        .withColumn("entry_month", explode(months))
        .groupBy(month)
        .agg(collect_list(interval).alias("pieces"))
        .withColumn("reach_from", explode(array_distinct("pieces.first")))
        .withColumn(
            "pieces", expr("filter(pieces, p -> reach_from BETWEEN p.first AND p.last)")
        )
        .selectExpr(
            "entry_month",
            "reach_from",
            "array_min(pieces.last) AS reach_to",
            f"{by_segment} AS by_segment",
        )
    )


def _in_tenure_bounds() -> Column:
    return col("months_subscribed").between(col("reach_from"), col("reach_to"))


def _index_month(tenure_column: str) -> Column:
    return _clamp(tenure_column, -1, _INDEXED_MONTHS + 1).cast("int")


def _clamp(value: Column | str, low: int, high: int) -> Column:
    return least(greatest(value, lit(low)), lit(high))
