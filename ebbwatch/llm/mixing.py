"""Mix sources to target weights using hash-based sampling, without sorting documents.

If a source's target is 1.4 times its size, every document is included once, and documents whose
hash is below a threshold are included again. The threshold is the hash at which the cumulative word
count reaches 40% of the source. It is found with a histogram of word counts by source and hash
bucket, repeatedly subdividing only the bucket that crosses the target until it has a single hash.

All budgets use the same hash, so a smaller mix is always a subset of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from ebbwatch.functions.columns import explode_rows, case_when
from ebbwatch.llm.expressions import word_count
from ebbwatch.llm.scratch import keep, scratch_table
from ebbwatch.operators.skew import SkewAwareLookup
from ebbwatch.operators.stacking import union_all

# Adds the column `weight` to a table with one row per `source`.
WeightFunction = Callable[[DataFrame], DataFrame]

_HASH_BITS = 60
_BUCKET_BITS = 12


def weights_by_source(weights: Mapping[str | None, float]) -> WeightFunction:
    """Assign weights by source name. Unlisted sources get weight 0."""

    def add_weights(sources: DataFrame) -> DataFrame:
        cases = (
            (col("source").eqNullSafe(name), weight) for name, weight in weights.items()
        )
        return sources.withColumn("weight", case_when(cases, 0))

    return add_weights


def round_robin_weights(*weights: float) -> WeightFunction:
    """Assign weights round-robin to sources sorted by code point, nulls last."""

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = array(*map(lit, weights))[col("place") % len(weights)]
        return _with_source_index(sources).withColumn("weight", weight).drop("place")

    return add_weights


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan: `source_size`, `target`, full `epochs` and `threshold` per budget and source."""

    plan: DataFrame
    budgets: tuple[float, ...]

    def assign(self, documents: DataFrame, budget: float) -> DataFrame:
        """Return each row's `doc_id`, `source`, `size`, `source_size`, `target` and `copies`."""
        sized = documents.select(
            "doc_id", "source", _document_word_count().alias("size"), *_sampling_keys()
        )
        with_copies = self._with_copies(sized, budget)
        return with_copies.select(
            "doc_id", "source", "size", "source_size", "target", "copies"
        )

    def take(self, documents: DataFrame, budget: float) -> DataFrame:
        """Return the sampled rows with all columns, each repeated by its planned copy count."""
        keyed = documents.select(struct("*").alias("row"), *_sampling_keys())
        repeated = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(keyed, budget).select("row", repeated).select("row.*")

    def _with_copies(self, df: DataFrame, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}."
            )
        plan = self.plan.filter(col("budget") == budget).drop("source")
        copies = col("epochs") + (col("hash") < col("threshold")).cast("int")
        return (
            SkewAwareLookup(plan, "source_key")
            .join(df, "inner")
            .withColumn("copies", copies)
        )


def plan_mix(
    documents: DataFrame,
    weight_fn: WeightFunction,
    budgets: Sequence[float],
    max_epochs: float = 2.0,
) -> MixPlan:
    """Allocate each budget, a multiple of the corpus word count, across sources by weight.

    Targets are capped at `max_epochs` times the source's word count. Any excess is redistributed by
    weight to sources below their cap. Each source is within half a document of its target.

    Null is treated as a regular source, and null or empty text has size 0. Rows with the same id
    and text all count toward the sizes and get the same copy count, like one longer document. A
    source with no words or no positive weight has target 0. Empty input yields an empty mix.
    """
    budgets = tuple(sorted({float(budget) for budget in budgets}))
    if not budgets or budgets[0] < 0 or max_epochs <= 0:
        raise ValueError(
            "A mix needs budgets that are not negative, and a positive max_epochs."
        )
    with scratch_table(
        documents.select(
            "source", _document_word_count().alias("size"), *_sampling_keys()
        )
    ) as doc_sizes:
        sources = doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _compute_targets(keep(weight_fn(sources)), budgets, max_epochs)
        plan = targets.join(
            _find_hash_thresholds(doc_sizes, targets), ["budget", "source_key"], "left"
        )
        return MixPlan(keep(plan.fillna({"threshold": 0}).drop("missing")), budgets)


def _document_word_count() -> Column:
    return word_count(col("text"))


def _sampling_keys() -> list[Column]:
    """Return a non-null source join key and the hash that orders rows within a source."""
    source_key = coalesce(concat(lit("="), col("source")), lit(""))
    row_hash = shiftrightunsigned(xxhash64("doc_id", "text"), 64 - _HASH_BITS)
    return [source_key.alias("source_key"), row_hash.alias("hash")]


def _with_source_index(sources: DataFrame) -> DataFrame:
    """Index sources using range partitioning, since there may be one per host in a web crawl.

    Only the row counts, one per shuffle partition, go through a single task and are broadcast.
    """
    order = asc_nulls_last("source")
    partitioned = keep(
        sources.repartitionByRange(order).withColumn("range_no", spark_partition_id())
    )
    offset = F.sum("count").over(Window.orderBy("range_no")) - col("count")
    partition_offsets = (
        partitioned.groupBy("range_no")
        .count()
        .select("range_no", offset.alias("start"))
    )
    index = (
        col("start")
        + row_number().over(Window.partitionBy("range_no").orderBy(order))
        - 1
    )
    with_offsets = partitioned.join(broadcast(partition_offsets), "range_no")
    return with_offsets.select(*sources.columns, index.alias("place"))


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute `target` per source and budget, as full `epochs` plus remaining (`missing`) words."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    rates = (
        {"budget": b, "level": _solve_words_per_weight(sources, b, max_epochs)}
        for b in budgets
    )
    return (
        sources.select("*", explode_rows(rates))
        .withColumn("target", least(size * float(max_epochs), col("level") * weight))
        .withColumn("epochs", zeroifnull(floor(try_divide("target", size))).cast("int"))
        .withColumn("missing", col("target") - col("epochs") * size)
        .drop("level", "weight")
    )


def _solve_words_per_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Find the rate, in words per unit weight, that exhausts the budget or caps every source.

    Each iteration runs one aggregation to divide the remaining budget among uncapped sources. This
    is Newton's method on a concave function, so the rate converges from below in a few iterations.
    The sums are exact, so the result does not depend on partitioning.
    """
    size = col("source_size")
    weight = col("weight")
    rate = 0.0
    while True:
        is_below_cap = size * float(max_epochs) > weight * rate
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when((weight > 0) & ~is_below_cap, size).otherwise(0)),
            F.sum(when((weight > 0) & is_below_cap, weight.cast("decimal(38,18)"))),
        ).first()
        next_rate = (
            (budget * total_words - max_epochs * capped_words) / float(uncapped_weight)
            if uncapped_weight
            else rate
        )
        if next_rate <= rate:
            return rate
        rate = next_rate


def _find_hash_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold whose cumulative word count is closest to each positive `missing`."""
    searches = targets.filter(col("missing") > 0).withColumn(
        "boundary", lit(0).cast("bigint")
    )
    has_single_hash = col("lowest") == col("highest")
    include_boundary = (2 * col("missing") >= col("words")).cast("bigint")
    resolved = []
    for shift in range(_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = keep(_refine_boundary_buckets(doc_sizes, searches, shift))
        resolved.append(boundaries.filter(has_single_hash))
        searches = boundaries.filter(~has_single_hash)
        if not searches.count():
            break
    threshold = col("lowest") + include_boundary
    return union_all(resolved).select(
        "budget", "source_key", threshold.alias("threshold")
    )


def _refine_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Subdivide each search's `boundary` bucket and return the sub-bucket that reaches the target."""
    search = struct("budget", "missing")
    by_bucket = searches.groupBy(concat_ws(":", "boundary", "source_key").alias("cell"))
    lookup = SkewAwareLookup(
        by_bucket.agg(collect_list(search).alias("searches")), "cell"
    )
    join_key = concat_ws(":", shiftright("hash", shift + _BUCKET_BITS), "source_key")
    boundary_docs = lookup.join(
        doc_sizes.filter(col("size") > 0).withColumn("cell", join_key), "inner"
    )
    histogram = (
        boundary_docs.select("source_key", "hash", "size", inline("searches"))
        .groupBy(
            "budget",
            "source_key",
            "missing",
            shiftright("hash", shift).alias("boundary"),
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("hash").alias("lowest"),
            F.max("hash").alias("highest"),
        )
    )
    running_total = F.sum("words").over(
        Window.partitionBy("budget", "source_key").orderBy("boundary")
    )
    remainders = histogram.withColumn(
        "missing", col("missing") - (running_total - col("words"))
    )
    return remainders.filter((col("missing") > 0) & (col("missing") <= col("words")))
