"""Stratified train/validation/test split with exact sizes and no shuffle of the full dataset.

Rows are ordered by a seeded content hash, and each stratum is split at two exact ranks.
Ranking a whole stratum would send a third of a year's data to one task. Because the hash is uniform,
each boundary falls very close to a known position, such as 70% of the hash range. Rows are counted in
hash buckets that narrow geometrically towards those positions. A bucket containing a boundary has about
sqrt(n) rows, and only those are ranked. All other rows are assigned by comparison with the boundary keys.

Duplicate rows should not leak across splits. If a boundary would separate them, the holdout range shifts
down by the smallest rank offset that avoids it, and the rows above it go to train. Duplicates are
separated only if no valid offset exists.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.functions.numeric import flag, total
from riskscreen.operators.profiling import class_sizes
from riskscreen.operators.relational import SkewSafeLookup, exclusive_running_sum
from riskscreen.schema import CLASSES, TARGET, YEAR

SPLIT_NAMES = ("train", "val", "test")
STRATA = (YEAR, TARGET)
BOUNDARY_COLUMNS = ("val_at", "test_at", "end_at")
MAX_BUCKET_WIDTH = 2.0**-8
MIN_BUCKET_WIDTH = 2.0**-40
OFFSET_GROWTH_FACTOR = 256
DUPLICATES_PER_BLOCK = 100_000

# SQL predicates comparing a boundary's rank with a range of ``count`` rows starting at rank ``first``.
NEAR_RANGE_SQL = "BETWEEN first AND first + count + reach"
IN_RANGE_SQL = "BETWEEN first AND first + count - 1"
SPLITS_RANGE_SQL = "BETWEEN first + 1 AND first + count - 1"


@dataclass(frozen=True)
class SplitSpec:
    """Validation and test fractions, and the seed used to order rows."""

    val: float = 0.15
    test: float = 0.15
    seed: int = 42

    def __post_init__(self):
        if min(self.val, self.test) < 0 or not 0 < self._held_out < 1:
            raise ValueError(
                "val and test must not be negative, and must sum to between 0 and 1"
            )

    @property
    def _held_out(self) -> Fraction:
        return _to_fraction(self.val) + _to_fraction(self.test)

    def train_size(self, n: str) -> str:
        """Return SQL for the train size of a stratum of ``n`` rows. The holdout size is rounded up."""
        return _floor_share_sql(n, 1 - self._held_out)

    def val_size(self, n: str) -> str:
        """Return SQL for the validation size of a stratum of ``n`` rows. Any rounding remainder goes to test."""
        return _floor_share_sql(
            f"{n} - {self.train_size(n)}", _to_fraction(self.val) / self._held_out
        )


def _to_fraction(value: float) -> Fraction:
    return Fraction(value).limit_denominator(10_000)


def _floor_share_sql(n: str, share: Fraction) -> str:
    """Return SQL for ``floor(n * share)`` in integer arithmetic, since ``0.7 * 90`` is just below 63 in doubles."""
    return f"(({n}) * {share.numerator} div {share.denominator})"


def _hash_bucket(spec: SplitSpec) -> Column:
    """Return a bucket id that is non-decreasing in ``_hash``, with narrower buckets near the expected boundaries."""
    position = "(_hash / pow(2, 64) + 0.5)"
    distances = [
        f"({position} - {boundary}d)"
        for boundary in (1 - spec.val - spec.test, 1 - spec.test, 1)
    ]
    log_terms = [
        f"int(sign({d})) * ceil(log1p(abs({d}) / {MIN_BUCKET_WIDTH}d))"
        for d in distances
    ]
    return F.expr(" + ".join([f"floor({position} / {MAX_BUCKET_WIDTH}d)", *log_terms]))


def _any_boundary_sql(condition: str) -> str:
    return " OR ".join(f"{boundary} {condition}" for boundary in BOUNDARY_COLUMNS)


def _find_boundary_buckets(
    bucketed_df: DataFrame, strata: Sequence[str], spec: SplitSpec, max_offset: int
) -> DataFrame:
    """Return the buckets that contain a boundary at any offset up to ``max_offset``.

    ``first`` is the 0-based rank of the bucket's first row. Validation starts at rank ``val_at``,
    test starts at ``test_at``, and train resumes at ``end_at``.
    """
    rank_exprs = (
        spec.train_size("n"),
        f"{spec.train_size('n')} + {spec.val_size('n')}",
        "n",
    )
    return (
        bucketed_df.groupBy(*strata, "band")
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy(*strata)))
        .withColumns(
            {
                "first": exclusive_running_sum("count", strata, "band"),
                **dict(zip(BOUNDARY_COLUMNS, map(F.expr, rank_exprs))),
            }
        )
        .withColumn("reach", F.least("val_at", F.lit(max_offset)))
        .filter(_any_boundary_sql(NEAR_RANGE_SQL))
        .drop("count", "n")
    )


def _find_min_offsets(ranked_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Find each stratum's smallest offset (``slide``), up to ``reach``, that keeps duplicate rows together.

    Each duplicate group rules out a range of offsets per boundary. The result is the first offset outside all ranges.
    """
    preceding_window = (
        Window.partitionBy(*strata)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranked_df.filter("count > 1")
        .withColumn("cut", F.explode(F.array(*BOUNDARY_COLUMNS)))
        .selectExpr(
            *strata,
            "reach",
            "cut - first - count + 1 AS low",
            "cut - first - 1 AS high",
        )
        .filter("high >= 0 AND low <= reach")
        .withColumn("free", F.zeroifnull(F.max("high").over(preceding_window) + 1))
        .groupBy(*strata, "reach")
        .agg(
            F.expr(
                "coalesce(min(free) FILTER (WHERE free < low), max(high) + 1) AS slide"
            )
        )
        .filter("slide <= reach")
        .drop("reach")
    )


def _find_boundary_keys(ranked_df: DataFrame, strata: Sequence[str]) -> DataFrame:
    """Find the sort key at each boundary, per stratum.

    ``divided`` lists the duplicate groups that span a boundary, and ``has_room`` is true if a larger offset is possible.
    """
    spanning_group = F.when(
        F.expr(_any_boundary_sql(SPLITS_RANGE_SQL)),
        F.struct("_key", "first", "count", *BOUNDARY_COLUMNS),
    )
    return ranked_df.groupBy(*strata).agg(
        *(
            F.expr(f"max(_key) FILTER (WHERE {boundary} {IN_RANGE_SQL}) AS {boundary}")
            for boundary in BOUNDARY_COLUMNS
        ),
        F.collect_list(spanning_group).alias("divided"),
        F.expr("bool_or(reach < val_at) AS has_room"),
    )


def _find_split_boundaries(
    bucketed_df: DataFrame, strata: Sequence[str], spec: SplitSpec
) -> SkewSafeLookup:
    """Find the boundaries, widening the offset search from 0 until duplicates stay together or no offsets remain."""
    max_offset = 0
    while True:
        boundary_rows_df = SkewSafeLookup(
            _find_boundary_buckets(bucketed_df, strata, spec, max_offset)
        ).join_to(bucketed_df, [*strata, "band"])
        first_rank = F.col("first") + exclusive_running_sum(
            "count", [*strata, "band"], "_key"
        )
        ranked_df = (
            boundary_rows_df.groupBy(*boundary_rows_df.columns)
            .count()
            .withColumn("first", first_rank)
            .filter(_any_boundary_sql(NEAR_RANGE_SQL))
        )
        if max_offset:
            with_offsets_df = SkewSafeLookup(
                _find_min_offsets(ranked_df, strata)
            ).join_to(ranked_df, strata, "left")
            ranked_df = with_offsets_df.withColumns(
                {
                    boundary: F.col(boundary) - F.zeroifnull("slide")
                    for boundary in BOUNDARY_COLUMNS
                }
            )
        boundaries = SkewSafeLookup(_find_boundary_keys(ranked_df, strata))
        if boundaries.values.filter("has_room AND size(divided) > 0").isEmpty():
            return boundaries
        max_offset = OFFSET_GROWTH_FACTOR * max(max_offset, 1)


def _split_label_sql(order_col: str) -> str:
    return f"""CASE
        WHEN {order_col} >= end_at THEN 'train'
        WHEN {order_col} >= test_at THEN 'test'
        WHEN {order_col} >= val_at THEN 'val'
        ELSE 'train' END AS split"""


def _explode_duplicates(duplicate_groups_df: DataFrame) -> DataFrame:
    """Explode duplicate groups into one row per ``rank``, distributing large groups across partitions in blocks."""
    return (
        duplicate_groups_df.selectExpr(
            "_key.*", *BOUNDARY_COLUMNS, "first", "first + count - 1 AS last"
        )
        .selectExpr(
            "*", f"explode(sequence(first, last, {DUPLICATES_PER_BLOCK})) AS block"
        )
        .repartition(duplicate_groups_df.sparkSession.sparkContext.defaultParallelism)
        .selectExpr(
            "*",
            f"explode(sequence(block, least(last, block + {DUPLICATES_PER_BLOCK - 1}))) AS rank",
        )
    )


def stratified_split(
    df: DataFrame, spec: SplitSpec = SplitSpec(), strata: Sequence[str] = STRATA
) -> DataFrame:
    """Add a ``split`` column that is deterministic given the seed and the stratum's rows. Strata must not be null."""
    keyed_df = df.withColumn("_hash", F.xxhash64(F.lit(spec.seed), *df.columns))
    keyed_df = keyed_df.withColumn("_key", F.struct("_hash", *df.columns))
    bucketed_df = keyed_df.select(*strata, "_key", _hash_bucket(spec).alias("band"))
    boundaries = _find_split_boundaries(bucketed_df, strata, spec)
    with_boundaries_df = boundaries.join_to(keyed_df, strata, "left")

    spanning_groups_df = boundaries.values.filter("size(divided) > 0")
    if spanning_groups_df.isEmpty():
        return with_boundaries_df.select(*df.columns, F.expr(_split_label_sql("_key")))
    non_spanning_df = with_boundaries_df.filter(
        "NOT array_contains(divided._key, _key)"
    ).select(*df.columns, F.expr(_split_label_sql("_key")))
    duplicates_df = _explode_duplicates(spanning_groups_df.select(F.inline("divided")))
    return non_spanning_df.union(
        duplicates_df.select(*df.columns, F.expr(_split_label_sql("rank")))
    )


def audit_split(
    df: DataFrame, splits: Mapping[str, DataFrame], strata: Sequence[str] = STRATA
) -> DataFrame:
    """Report split sizes per stratum, and count distinct rows in multiple splits, in no split or not in the input.

    The input and the splits are unioned and grouped by all input columns: one shuffle instead of six set differences.
    """
    sources = {"n": df, **{f"n_{split}": splits[split] for split in SPLIT_NAMES}}
    union_df = reduce(
        DataFrame.unionByName,
        (
            source_df.withColumn("source", F.lit(name))
            for name, source_df in sources.items()
        ),
    )
    row_counts_df = union_df.groupBy(*df.columns).agg(
        *(F.count_if(F.col("source") == name).alias(name) for name in sources)
    )
    split_count = total(flag(F.col(f"n_{split}") > 0) for split in SPLIT_NAMES)
    return row_counts_df.groupBy(*strata).agg(
        *(F.sum(name).alias(name) for name in sources),
        F.count_if(split_count > 1).alias("n_shared"),
        F.count_if(split_count == 0).alias("n_lost"),
        F.count_if(F.col("n") == 0).alias("n_foreign"),
    )


def compute_train_class_weights(
    df: DataFrame, spec: SplitSpec = SplitSpec(), strict: bool = False
) -> DataFrame:
    """Compute balanced class weights for each year's train split.

    Split sizes are derived from the class counts, so the split itself is not computed. A class with no
    training rows gets a null weight, or raises ``InvalidDataError`` if ``strict`` is set.
    """
    year_total = F.sum("n_train").over(Window.partitionBy(YEAR))
    weights_df = (
        class_sizes(df)
        .select(YEAR, TARGET, F.expr(spec.train_size("n")).alias("n_train"))
        .withColumn("weight", F.try_divide(year_total, len(CLASSES) * F.col("n_train")))
    )
    if strict and (empty_class := weights_df.filter(F.col("n_train") == 0).first()):
        raise InvalidDataError(
            f"the train part of {empty_class[YEAR]} has no rows of class {empty_class[TARGET]}"
        )
    return weights_df
