"""Weighted source mixing with a cap on the number of epochs per source.

A word budget is allocated across sources by water-filling. If a source's target is 2.4 times its size, every
document is included twice, and a third copy is sampled in seeded hash order until 0.4 of its words are covered.

A document's sampling hash is its ``draw``. The cutoff is computed from word totals per hash range and from the rows
of the range containing it. Both are about the square root of a source's row count, so no source needs a full sort.

Sources are held in a DataFrame, so high-cardinality keys such as crawl hosts are supported. A small source table
is broadcast to avoid shuffling text. A larger one uses a shuffle join, with skewed sources split across tasks.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.frames import (
    HotKeys,
    Materializer,
    quoted_col,
    scratch_tables,
    text_or_empty,
    with_global_index,
    row_struct,
)
from riskscreen.operators.relational import create_local_df, exclusive_running_sum
from riskscreen.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
DRAW_BITS = 62
MIN_RANGE_ROWS = 200
MAX_EXCEPTIONS = 8
MAX_WEIGHT = 1e18
# Upper bound on the in-memory size of one row of the mix plan, excluding the source name.
PLAN_ROW_BYTES = 192
RESULT_COLUMNS = ("size", "source_size", "target", "copies")

Weights = Mapping[str | None, float] | Callable[[Column], Column]
SourceJoin = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class MixSpec:
    """Mix settings: sample ``budget`` times the corpus word count, with at most ``max_epochs`` epochs per source.

    ``broadcast_bytes`` is the broadcast threshold for the source table and does not affect results.
    """

    budget: float = 1.0
    max_epochs: float = 3
    seed: int = 42
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"
    broadcast_bytes: int = 16 << 20


def _stable_sum(value: Column) -> Column:
    """Sum as decimals, because a floating-point sum depends on row order."""
    return F.zeroifnull(F.sum(value.cast("decimal(38, 15)")))


def allocate_budget(sources: DataFrame, budget: Fraction | float) -> DataFrame:
    """Add ``target``, each source's share of ``budget`` in proportion to ``weight`` and limited to ``cap``.

    Each iteration runs one aggregation, clamps the sources that exceed their caps and redistributes the remaining
    budget. If the caps are too low for the budget, every source with a positive weight ends at its cap.
    """
    cap, weight = F.col("cap"), F.col("weight")
    if not sources.filter(~weight.between(0, MAX_WEIGHT)).isEmpty():
        raise ValueError(f"weights must lie between 0 and {MAX_WEIGHT:g}")
    share, n_clamped = F.lit(0.0), -1
    while True:
        over_cap = share > cap
        aggregates = (
            F.count_if(over_cap),
            _stable_sum(F.when(over_cap, cap)),
            _stable_sum(F.when(~over_cap, weight)),
        )
        n_over_cap, clamped_total, unclamped_weight = sources.agg(*aggregates).first()
        if n_over_cap <= n_clamped or not unclamped_weight:
            return sources.withColumn("target", F.least(cap, share))
        share = (
            weight * float(budget - Fraction(clamped_total)) / float(unclamped_weight)
        )
        n_clamped = n_over_cap


def _source_key(name: Column) -> Column:
    """Build the non-null join key ``source``, which sorts by code point with the null name last."""
    return F.struct(name.isNull().alias("is_null"), name.alias("name")).alias("source")


def _with_weights(
    totals: DataFrame, weights: Weights, store: Materializer
) -> DataFrame:
    if callable(weights):
        source = F.struct("source.name", F.col("source_size").alias("size"), "place")
        weighted = with_global_index(totals, "source", store).withColumn(
            "weight", weights(source).cast("double")
        )
    else:
        records = (
            {"name": name, "weight": float(weight)} for name, weight in weights.items()
        )
        weight_lookup = create_local_df(
            totals.sparkSession, records, "name string, weight double"
        )
        weighted = totals.join(
            weight_lookup.select(_source_key(F.col("name")), "weight"), "source", "left"
        )
    return store(
        weighted.select(*totals.columns, F.zeroifnull("weight").alias("weight"))
    )


def _source_targets(weighted: DataFrame, n_words: int, spec: MixSpec) -> DataFrame:
    """Compute each source's ``target``, its split into ``whole`` epochs and ``rest`` words, and its hash range width."""
    capped = weighted.withColumn("cap", F.col("source_size") * float(spec.max_epochs))
    n_ranges = f"floor(count / greatest(sqrt(count), {MIN_RANGE_ROWS}))"
    return allocate_budget(capped, Fraction(spec.budget) * n_words).selectExpr(
        *("source", "source_size", "target"),
        "bigint(rint(target)) div greatest(source_size, 1) AS whole",
        "bigint(rint(target)) % greatest(source_size, 1) AS rest",
        f"{DRAW_BITS} - length(trim(LEADING '0' FROM bin({n_ranges}))) AS range_bits",
    )


def _minimize_gap(
    sizes: np.ndarray, n_selected: int, target: int
) -> tuple[int, list[int]]:
    """Greedily adjust the first ``n_selected`` sizes towards ``target``; return the absolute gap and flipped indices."""
    gap = target - sizes[:n_selected].sum()
    deltas = np.concatenate([-sizes[:n_selected], sizes[n_selected:]])
    flipped = []
    while len(flipped) < MAX_EXCEPTIONS and abs(
        gap - deltas[best := np.abs(gap - deltas).argmin()]
    ) < abs(gap):
        flipped.append(best)
        gap, deltas[best] = gap - deltas[best], 0
    return abs(gap), flipped


def _choose_range_cutoff(
    draws: np.ndarray, sizes: np.ndarray, missing: int
) -> tuple[int, np.ndarray]:
    """Return the cutoff and exceptions that best match ``missing`` words, trying both sides of the boundary draw."""
    n_fitting = np.searchsorted(np.cumsum(sizes), missing, side="right")
    (_, flipped), offset = min(
        (_minimize_gap(sizes, n_fitting + offset, missing), offset) for offset in (0, 1)
    )
    return draws[n_fitting] + offset, draws[flipped]


def _best_cutoff(sorted_draws: Column, missing: Column) -> Column:
    """Compute the ``(cut, exceptions)`` struct from a sorted array of ``(draw, size)``."""

    @F.arrow_udf("cut bigint, exceptions array<bigint>")
    def choose_cutoffs(draws: pa.Array, sizes: pa.Array, targets: pa.Array) -> pa.Array:
        numpy_columns = (
            (row.values.to_numpy() for row in column) for column in (draws, sizes)
        )
        result_type = pa.struct(
            [("cut", pa.int64()), ("exceptions", pa.list_(pa.int64()))]
        )
        return pa.array(
            map(_choose_range_cutoff, *numpy_columns, targets.to_pylist()), result_type
        )

    return choose_cutoffs(sorted_draws["draw"], sorted_draws["size"], missing)


def _choose_source_join(totals: DataFrame, use_broadcast: bool) -> SourceJoin:
    """Choose a broadcast or skew-aware join from documents to a table with at most one row per source in ``totals``."""
    if use_broadcast:
        return lambda df, lookup: df.join(F.broadcast(lookup), "source")
    hot_keys = HotKeys(totals, "source")
    return lambda df, lookup: hot_keys.join(df, lookup, "draw")


def _with_cutoffs(
    sources: DataFrame, doc_stats: DataFrame, join: SourceJoin
) -> DataFrame:
    """Add ``cut``, the cutoff below which draws get an extra copy, and ``exceptions``, the draws that invert this rule.

    Both are null for a source whose target is a whole number of epochs.
    """
    ranged = join(doc_stats, sources.filter("rest > 0")).selectExpr(
        "*", "shiftright(draw, range_bits) AS range"
    )
    ranges = ranged.groupBy("source", "rest", "range").agg(F.sum("size").alias("words"))
    ranges = ranges.withColumn(
        "missing", F.col("rest") - exclusive_running_sum("words", ["source"], "range")
    )
    contains_cutoff = (F.col("missing") >= 0) & (F.col("missing") < F.col("words"))
    boundary_ranges = ranges.filter(contains_cutoff).select(
        "source", F.col("range").alias("last_range"), "missing"
    )
    boundary_docs = join(ranged, boundary_ranges).filter(
        F.col("range") == F.col("last_range")
    )
    draws = boundary_docs.groupBy("source", "missing", "draw").agg(
        F.sum("size").alias("size")
    )
    sorted_draws = F.sort_array(F.collect_list(F.struct("draw", "size")))
    cutoffs = draws.groupBy("source", "missing").agg(
        _best_cutoff(sorted_draws, F.col("missing")).alias("best")
    )
    return sources.join(cutoffs.select("source", "best.*"), "source", "left")


def _sampling_columns(spec: MixSpec) -> list[Column]:
    sampling_hash = F.xxhash64(
        F.lit(spec.seed), quoted_col(spec.id_col), quoted_col(spec.text_col)
    )
    return [
        _source_key(quoted_col(spec.source_col).cast("string")),
        F.regexp_count(text_or_empty(spec.text_col), F.lit(WORD))
        .cast("bigint")
        .alias("size"),
        F.shiftrightunsigned(sampling_hash, 64 - DRAW_BITS).alias("draw"),
    ]


def _with_copy_counts(
    docs: DataFrame, row: Column, weights: Weights, spec: MixSpec
) -> DataFrame:
    with scratch_tables(docs.sparkSession, "mix") as store:
        doc_stats = store(docs.select(*_sampling_columns(spec)))
        totals = store(
            doc_stats.groupBy("source").agg(
                F.sum("size").alias("source_size"), F.count("*").alias("count")
            )
        )
        row_bytes = PLAN_ROW_BYTES + F.zeroifnull(F.octet_length("source.name"))
        n_words, plan_bytes = totals.agg(
            F.zeroifnull(F.sum("source_size")), F.zeroifnull(F.sum(row_bytes))
        ).first()
        join = _choose_source_join(totals, plan_bytes <= spec.broadcast_bytes)
        sources = _source_targets(_with_weights(totals, weights, store), n_words, spec)
        plan = materialize(_with_cutoffs(sources, doc_stats, join), "mix-plan")
    has_extra_copy = (F.col("draw") < F.col("cut")) != F.array_contains(
        "exceptions", F.col("draw")
    )
    planned = join(docs.select(row, *_sampling_columns(spec)), plan)
    return planned.withColumn(
        "copies", F.col("whole") + F.zeroifnull(has_extra_copy.cast("int"))
    )


def plan_mix(docs: DataFrame, weights: Weights, spec: MixSpec = MixSpec()) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and the number of ``copies`` to sample.

    ``weights`` maps sources to weights, or is a function of a struct column with a source's ``name``, its ``size``
    in words and its index ``place`` in code point order, such as ``lambda source: source["size"] ** 0.7``. A source
    with no weight or no words is not sampled, and a negative or non-finite weight raises ``ValueError``. Each source's
    sampled word count is within half a document of its target, and the sample depends only on the rows and the seed.

    Null is a separate source that sorts last. Null or empty text has zero words, and long text is not truncated.
    Rows with the same id and text are sampled together, as one larger document. Existing columns with the output
    names are overwritten, and empty input gives empty output.
    """
    return _with_copy_counts(
        docs, row_struct(docs, *RESULT_COLUMNS), weights, spec
    ).select("row.*", *RESULT_COLUMNS)


def mix_sources(
    docs: DataFrame, weights: Weights, spec: MixSpec = MixSpec()
) -> DataFrame:
    """Return the mixed corpus: each row, unchanged, repeated ``copies`` times as computed by :func:`plan_mix`."""
    planned = _with_copy_counts(docs, row_struct(docs), weights, spec)
    return planned.select(
        "row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    ).select("row.*")
