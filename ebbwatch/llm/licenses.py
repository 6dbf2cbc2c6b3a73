"""Detect license notices anywhere in a document, using only built-in Spark functions.

Shingles are word bigrams. MinHash LSH band keys are computed over overlapping windows of shingles,
and a collision with a template window makes that template a candidate at that position. Candidates
are verified by comparing the surrounding passage's shingles with the template's as strings.

Templates are windowed with a stride of 1, so some document windows align with template windows
regardless of a notice's offset. Short notices use a smaller window size.
"""

import math
import random
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ebbwatch.functions.columns import explode_rows, case_when
from ebbwatch.llm.expressions import let, index_range
from ebbwatch.llm.license_templates import TEMPLATES, LICENSE_TERMS, LicenseTemplate
from ebbwatch.llm.scratch import keep
from ebbwatch.operators.skew import SkewAwareLookup

MIN_CONTAINMENT = 0.8
RECALL = 0.999

_HASH_MASK = 2**31 - 1


@dataclass(frozen=True)
class BandingConfig:
    """LSH settings: windows of `width` shingles with 50% overlap and `rows` MinHashes per band."""

    width: int
    rows: int

    @property
    def stride(self) -> int:
        return self.width // 2

    @property
    def shortest_template(self) -> int:
        """Minimum template length, in shingles, that contains a full window at any offset."""
        return self.width + self.stride - 1

    def bands(self, containment: float, recall: float) -> int:
        """Return the band count needed to reach `recall` for one window at `containment`."""
        overlap = math.ceil(round(containment * self.width, 9))
        miss_prob = 1 - (overlap / (2 * self.width - overlap)) ** self.rows
        return math.ceil(math.log(1 - recall, miss_prob)) if miss_prob else 1


BANDING_CONFIGS = (BandingConfig(width=10, rows=3), BandingConfig(width=2, rows=6))


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    recall: float = RECALL,
) -> DataFrame:
    """Return each row's `doc_id`, `matches`, and the strictest match's `license` and `terms`.

    A match has a license, its terms and its containment: the fraction of the template's shingles
    found in one passage. Case, punctuation and line breaks are ignored. Each template family
    reports the match with the highest score (matched minus missing shingles), with ties going to
    the stricter license.

    Returns one row per input row, including duplicates and null ids. Text is never truncated. Null
    or empty text yields no matches and null `license` and `terms`.
    """
    if not 0.6 <= min_containment <= 1 or not 0 < recall < 1:
        raise ValueError(
            "Containment must lie between 0.6 and 1, and recall between 0 and 1."
        )
    template_df = _build_template_table(documents.sparkSession, templates)
    bands = [
        _minhash_multipliers(b, b.bands(min_containment, recall))
        for b in BANDING_CONFIGS
    ]
    index = _explode_band_keys(template_df.withColumn("stride", lit(1)), bands)
    index = SkewAwareLookup(
        index.select("band_key", "template", "length").distinct(), "band_key"
    )

    keyed = documents.select(
        "doc_id", "text", xxhash64("doc_id", "text").alias("row_key")
    )
    scales = explode_rows(
        {"scale": i, "stride": b.stride} for i, b in enumerate(BANDING_CONFIGS)
    )
    hashed = keyed.select("row_key", _hashed_shingles(col("text")).alias("hashes"))
    windows = _explode_band_keys(hashed.select("*", scales), bands)
    hits = index.join(windows.select("row_key", "start", "band_key"), "inner")

    # Bin hit offsets by template length so that nearby hits share one passage, verified once.
    offset_bin = floor(col("start") / col("length")).cast("int").alias("cell")
    template_lookup = SkewAwareLookup(template_df.drop("hashes", "scale"), "template")
    candidates = template_lookup.join(
        hits.select("row_key", "template", offset_bin).distinct(), "inner"
    )
    candidate_list = collect_list(struct(candidates.drop("row_key").columns)).alias(
        "candidates"
    )
    joined = SkewAwareLookup(
        candidates.groupBy("row_key").agg(candidate_list), "row_key"
    ).join(keyed, "left")

    verified = let(
        _shingles(col("text")), partial(_verify_candidates, col("candidates"))
    )
    matches = when(
        isnotnull("candidates"), _best_match_per_family(verified, min_containment)
    )
    scanned = joined.select("doc_id", coalesce(matches, F.array()).alias("matches"))
    strictest = get("matches", 0)
    return scanned.withColumns({name: strictest[name] for name in ("license", "terms")})


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(r"[\p{L}\p{N}]+"), 0)


def _pairs(text: Column, combine: Callable[[Column, Column], Column]) -> Column:
    def build_bigrams(words: Column) -> Column:
        return transform(
            index_range(size(words) - 1), lambda i: combine(words[i], words[i + 1])
        )

    return let(_extract_words(text), build_bigrams)


def _shingles(text: Column) -> Column:
    return _pairs(text, lambda first, second: concat_ws(" ", first, second))


def _hashed_shingles(text: Column) -> Column:
    return _pairs(
        text, lambda first, second: xxhash64(first, second).bitwiseAND(_HASH_MASK)
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    if not templates:
        raise ValueError("There are no templates to scan for.")
    template_rows = explode_rows(
        {
            **template._asdict(),
            "template": i,
            "strictness": LICENSE_TERMS.index(template.terms),
        }
        for i, template in enumerate(templates)
    )
    text, length = col("text"), col("length")
    scale = case_when(
        (length >= b.shortest_template, i) for i, b in enumerate(BANDING_CONFIGS)
    )
    template_df = keep(
        spark.range(0, 1, numPartitions=1)
        .select(template_rows)
        .withColumns({"hashes": _hashed_shingles(text), "shingles": _shingles(text)})
        .withColumns({"length": size("hashes"), "shingles": array_distinct("shingles")})
        .withColumn("scale", scale)
        .drop("text")
    )
    if template_df.filter(isnull("scale")).count():
        raise ValueError("A template needs at least three words.")
    return template_df


def _minhash_multipliers(banding: BandingConfig, num_bands: int) -> Column:
    """Return the random odd multipliers that define each band's MinHash permutations."""
    random_odd = partial(random.Random(banding.width).randrange, 1, _HASH_MASK, 2)
    multipliers = (
        [random_odd() for _ in range(banding.rows)] for _ in range(num_bands)
    )
    return F.array([F.array(*map(lit, band)) for band in multipliers]).cast(
        "array<array<bigint>>"
    )


def _explode_band_keys(df: DataFrame, bands: Sequence[Column]) -> DataFrame:
    """Explode `hashes` into one row per window and band, using the row's `scale` and `stride`."""

    def select_by_scale(values: Sequence[object]) -> Column:
        """Return a non-nullable column; a join's null check would evaluate a nullable key twice."""
        cases = [(col("scale") == i, value) for i, value in enumerate(values)]
        return case_when(cases[:-1], default=values[-1])

    def hash_band(banding: BandingConfig) -> Column:
        window = [col(f"hash_{i}") for i in range(banding.width)]
        factors = [col(f"factor_{i}") for i in range(banding.rows)]
        minhashes = (
            least(*((h * f).bitwiseAND(_HASH_MASK) for h in window)) for f in factors
        )
        return xxhash64(*minhashes)

    def unpack_array(
        array: str, prefix: str, start: Column, count: int
    ) -> dict[str, Column]:
        values = (coalesce(get(array, start + i), lit(0)) for i in range(count))
        return {f"{prefix}_{i}": value for i, value in enumerate(values)}

    last_start = size("hashes") - select_by_scale(
        [banding.width for banding in BANDING_CONFIGS]
    )
    starts = when(last_start >= 0, sequence(lit(0), last_start, "stride"))
    return (
        df.withColumn("start", explode(starts))
        .withColumns(
            unpack_array(
                "hashes", "hash", col("start"), max(b.width for b in BANDING_CONFIGS)
            )
        )
        .withColumn("band", explode(select_by_scale(bands)))
        .withColumns(
            unpack_array("band", "factor", lit(0), max(b.rows for b in BANDING_CONFIGS))
        )
        .withColumn(
            "band_key",
            select_by_scale([hash_band(banding) for banding in BANDING_CONFIGS]),
        )
    )


def _verify_candidates(candidates: Column, shingles: Column) -> Column:
    """Compute the exact containment of each candidate's template in the surrounding passage."""

    def verify(candidate: Column) -> Column:
        length = candidate["length"]
        template_shingles = candidate["shingles"]
        start = greatest((candidate["cell"] - 1) * length, lit(0))
        overlap = size(
            array_intersect(template_shingles, F.slice(shingles, start + 1, 3 * length))
        )
        return let(
            overlap,
            lambda count: _build_match(candidate, count, size(template_shingles)),
        )

    return transform(candidates, verify)


def _build_match(candidate: Column, overlap: Column, template_size: Column) -> Column:
    """Build a match struct. Field order determines how matches rank within a family."""
    return struct(
        candidate["family"].alias("family"),
        (2 * overlap - template_size).alias("evidence"),
        *(candidate[name].alias(name) for name in ("strictness", "license", "terms")),
        (overlap / template_size).alias("containment"),
    )


def _best_match_per_family(matches: Column, min_containment: float) -> Column:
    """Return each family's best match that meets `min_containment`, strictest first."""

    def select_fields(*names: str) -> Callable[[Column], Column]:
        return lambda match: struct([match[name].alias(name) for name in names])

    def keep_last_per_family(ranked: Column) -> Column:
        def is_last_in_family(match: Column, i: Column) -> Column:
            return ~match["family"].eqNullSafe(get(ranked, i + 1)["family"])

        return F.filter(ranked, is_last_in_family)

    eligible = F.filter(matches, lambda match: match["containment"] >= min_containment)
    best = let(sort_array(eligible), keep_last_per_family)
    output_fields = "license", "terms", "containment"
    strictest_first = sort_array(
        transform(best, select_fields("strictness", *output_fields)), asc=False
    )
    return transform(strictest_first, select_fields(*output_fields))
