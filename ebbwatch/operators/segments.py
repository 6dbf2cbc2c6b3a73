"""Segment-level customer metrics. One scan explodes all segment families into long format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    get,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    ln,
    log2,
    map_from_arrays,
    posexplode,
    size,
    stack,
    try_divide,
    when,
    zeroifnull,
)

from ebbwatch.functions import churn, exact
from ebbwatch.functions.columns import explode_rows, total
from ebbwatch.functions.segments import (
    FAMILIES,
    SEGMENTS,
    family_name,
    segment_name,
    segment_no,
)
from ebbwatch.operators import skew
from ebbwatch.operators.stacking import union_all
from ebbwatch.vocabulary import NO_SEGMENT

PERCENTILES = (10, 25, 50, 75, 90, 99)

ATTRIBUTES = (
    "gender",
    "senior",
    "partner",
    "dependents",
    "amount_services",
    "months_subscribed",
    "monthly_cost",
    "contract_type",
    "payment_method",
)

# Tolerance, in bits, within which information gains are treated as equal.
_EPSILON_BITS = 1e-12

# The KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.1%.
_SKETCH_SIZE = 2000


def assign_segments(customers: DataFrame) -> DataFrame:
    """Return one row per customer for each `family` and `segment` they belong to."""
    return _with_segment_names(_explode_segments(customers, FAMILIES))


def tenure_histogram(
    customers: DataFrame,
    families: Sequence[str] = FAMILIES,
    also_by: Sequence[Column] = (),
) -> DataFrame:
    """Count total, churned and active customers by segment, tenure month and `also_by`.

    The histogram is sufficient for tenure clustering, and scales with distinct tenures rather than
    customers. Map-side partial aggregation keeps large segments from causing skew.
    """
    members = _explode_segments(
        customers.filter(isnotnull("months_subscribed")), families
    )
    histogram = members.groupBy("segment_no", "months_subscribed", *also_by).agg(
        *churn.count_aggregates()
    )
    return _with_segment_names(histogram)


def compute_churn_rates(customers: DataFrame) -> DataFrame:
    """Compute churn rate, lift and lost revenue for every segment, including empty ones."""
    with_lost_revenue = customers.withColumn(
        "lost", when(churn.is_churned(), col("monthly_cost"))
    )
    totals = (
        _explode_segments(with_lost_revenue, FAMILIES)
        .groupBy("segment_no")
        .agg(*churn.count_aggregates(), exact.exact_sum("lost").alias("lost"))
        .withColumn("lost_revenue", exact.rounded_sum(col("lost")))
    )
    segment_ids = customers.sparkSession.range(0, len(SEGMENTS), numPartitions=1)
    all_segments = segment_ids.select(col("id").cast("int").alias("segment_no"))
    rate = churn.churn_rate(col("churned"), col("active"))
    rates = (
        all_segments.join(totals, "segment_no", "left")
        .fillna(0)
        .select(
            "segment_no",
            "customers",
            "churned",
            rate.alias("churn_rate"),
            try_divide(rate, customers.agg(avg("churn")).scalar()).alias("lift"),
            "lost_revenue",
        )
    )
    return _with_segment_names(rates)


def rank_churn_drivers(customers: DataFrame) -> DataFrame:
    """Rank the `ATTRIBUTES` by their mutual information with churn, in bits.

    Each distinct value is one level, except for monthly cost, which is binned by charge segment.
    """
    levels = {name: col(name) for name in ATTRIBUTES} | {
        "monthly_cost": segment_no("charge")
    }
    unpivoted = explode_rows(
        {"attribute": name, "level": v.cast("string")} for name, v in levels.items()
    )
    labelled = customers.filter(isnotnull("churn")).select("churn", unpivoted)
    counts = labelled.groupBy("attribute", "level").agg(*churn.count_aggregates())
    one_row = customers.sparkSession.range(0, 1, numPartitions=1)
    all_attributes = one_row.select(explode(lit(list(ATTRIBUTES))).alias("attribute"))

    customer_count = col("customers")
    gain = col("information_gain")
    shares = [try_divide(name, customer_count) for name in ("churned", "active")]
    entropy = -total(zeroifnull(share * log2(share)) for share in shares)
    raw_gain = entropy - try_divide("bits_left", customer_count)
    clamped_gain = when(raw_gain >= _EPSILON_BITS, raw_gain).otherwise(0)
    rank_window = Window.orderBy(gain.desc())
    higher_gains = F.filter("gains", lambda other: other - gain > _EPSILON_BITS)
    return (
        union_all([counts, all_attributes])
        .groupBy("attribute")
        .agg(
            F.count(customer_count).alias("levels"),
            F.sum(customer_count * entropy).alias("bits_left"),
            *churn.sum_count_columns(),
        )
        .withColumn("information_gain", clamped_gain)
        .withColumn("gains", collect_list(gain).over(rank_window))
        .withColumns(
            {
                "gain_share": try_divide(gain, entropy),
                "driver_rank": size(higher_gains) + 1,
            }
        )
        .select("attribute", "levels", gain, "gain_share", "driver_rank")
    )


def drift(base: DataFrame, delivered: DataFrame) -> DataFrame:
    """Compute each segment's share of the base and of a delivery, and the drift between them.

    `family_drift` is the family's population stability index (PSI), the sum of its segments'
    `drift`. Below 0.1 is commonly read as stable and above 0.25 as a significant shift. Counts are
    smoothed by adding 0.5 so that the PSI stays finite if a segment is missing from one side.
    """
    combined = union_all(
        df.withColumn("is_delivered", lit(is_delivered))
        for df, is_delivered in ((base, False), (delivered, True))
    )
    family_segments = posexplode(array([segment_no(family) for family in FAMILIES]))
    counts = (
        combined.select(
            "is_delivered", family_segments.alias("family_no", "segment_no")
        )
        .groupBy("family_no", "segment_no")
        .agg(
            count_if(~col("is_delivered")).alias("base"),
            count_if("is_delivered").alias("delivery"),
        )
    )
    family_window = Window.partitionBy("family_no")

    def compute_share(count: Column) -> Column:
        return try_divide(count, F.sum(count).over(family_window))

    expected, actual = (compute_share(col(side) + 0.5) for side in ("base", "delivery"))
    shares = {
        f"{side}_share": compute_share(col(side)) for side in ("base", "delivery")
    }
    has_both = shares["base_share"].isNotNull() & shares["delivery_share"].isNotNull()
    psi_terms = counts.withColumns(
        {**shares, "drift": when(has_both, (actual - expected) * ln(actual / expected))}
    )
    return psi_terms.select(
        get(lit(list(FAMILIES)), "family_no").alias("family"),
        coalesce(segment_name(col("segment_no")), lit(NO_SEGMENT)).alias("segment"),
        *shares,
        "drift",
        F.sum("drift").over(family_window).alias("family_drift"),
    )


def estimate_quantiles(
    customers: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Estimate percentiles of each measure by segment and churn status, using KLL sketches."""
    sketches = (
        _explode_segments(customers.filter(isnotnull("churn")), FAMILIES)
        .groupBy("segment_no", "churn", skew.partition_group())
        .agg(
            *(
                kll_sketch_agg_double(name, _SKETCH_SIZE).alias(name)
                for name in measures
            )
        )
        .unpivot(["segment_no", "churn"], list(measures), "measure", "sketch")
        .groupBy("segment_no", "churn", "measure")
        .agg(kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", kll_sketch_get_n_double("sketch"))
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_double("sketch", ranks)
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), quantiles))
    estimates = (
        sketches.filter(col("value_count") > 0)
        .select("*", by_percentile.alias("percentile", "estimate"))
        .select(
            "segment_no", "churn", "measure", "percentile", "value_count", "estimate"
        )
    )
    return _with_segment_names(estimates)


def _explode_segments(customers: DataFrame, families: Sequence[str]) -> DataFrame:
    segment_ids = stack(lit(len(families)), *map(segment_no, families))
    return customers.withColumn("segment_no", segment_ids).filter(
        isnotnull("segment_no")
    )


def _with_segment_names(df: DataFrame) -> DataFrame:
    segment_id = col("segment_no")
    name_cols = [
        family_name(segment_id).alias("family"),
        segment_name(segment_id).alias("segment"),
    ]
    return df.select(*name_cols, "*").drop("segment_no")
