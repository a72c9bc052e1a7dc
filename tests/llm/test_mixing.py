import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import partial

import pytest

from riskscreen.llm import queries
from riskscreen.llm.mixing import MixSpec, mix_sources, plan_mix, allocate_budget
from riskscreen.session import run_concurrently
from tests.llm.support import (
    collect_multiset,
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    read_sample_rows,
    add_conflicting_columns,
)

SOURCE_DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def redistribute_until_feasible(caps, weights, budget):
    capped = set()
    while True:
        remaining_budget, remaining_weight = budget - sum(caps[s] for s in capped), sum(
            w for s, w in weights.items() if s not in capped
        )
        targets = {
            s: (
                caps[s]
                if s in capped
                else Fraction(remaining_budget * weights[s], remaining_weight)
            )
            for s in caps
        }
        if not (over_cap := {s for s in caps if targets[s] > caps[s]}):
            return targets
        capped |= over_cap


def compute_target_deviations(rows):
    sampled_words = defaultdict(int)
    for row in rows:
        sampled_words[row.source, row.target] += row.size * row.copies
    return {
        source: abs(word_count - target)
        for (source, target), word_count in sampled_words.items()
    }


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(13)
    sources = rng.choices(["hot", "mid", "rare"], [80, 18, 2], k=5000)
    return create_df(
        spark,
        (
            (doc_id, "w " * rng.randint(1, 200), source)
            for doc_id, source in enumerate(sources)
        ),
        SOURCE_DOCUMENT_SCHEMA,
    )


def test_water_filling_matches_iterative_redistribution(spark):
    def assert_matches_reference(caps, weights, budget):
        rows = ((source, float(caps[source]), weights[source]) for source in caps)
        allocation_df = allocate_budget(
            create_df(spark, rows, "source int, cap double, weight double").coalesce(1),
            budget,
        )
        expected = {
            source: float(target)
            for source, target in redistribute_until_feasible(
                caps, weights, budget
            ).items()
        }
        assert dict(allocation_df.select("source", "target").collect()) == expected

    rng, comparisons = random.Random(14), []
    for _ in range(300):
        caps = {
            source: Fraction(rng.choice([0, 3, 30, 300, 900]))
            for source in range(rng.randint(1, 7))
        }
        weights, budget = {source: rng.choice([1, 2, 5]) for source in caps}, Fraction(
            rng.randint(0, 1500)
        )
        comparisons.append(partial(assert_matches_reference, caps, weights, budget))
    run_concurrently(spark, comparisons)


@pytest.mark.parametrize("weight", [-1, float("nan"), float("inf")])
def test_rejects_invalid_weights(docs, weight):
    with pytest.raises(ValueError, match="weights"):
        plan_mix(docs, {"hot": 1, "mid": weight})


def test_weights_can_be_derived_from_source_sizes(docs):
    rows = plan_mix(
        docs, lambda source: source["size"] ** 0.5, MixSpec(budget=0.1)
    ).collect()
    targets = {row.source_size: row.target for row in rows}
    budget_per_weight = 0.1 * sum(targets) / sum(size**0.5 for size in targets)
    assert targets == pytest.approx(
        {size: budget_per_weight * size**0.5 for size in targets}
    )


def test_shuffle_join_matches_broadcast_join(spark, docs):
    docs = docs.union(
        create_df(
            spark,
            [(1, "a b", None), (2, "c", None), (3, None, "blank")],
            SOURCE_DOCUMENT_SCHEMA,
        )
    )
    shuffle_join_df = plan_mix(
        docs, queries.round_robin_weights, MixSpec(broadcast_bytes=0)
    )
    assert "Broadcast" not in get_physical_plan(shuffle_join_df)
    assert collect_multiset(shuffle_join_df) == collect_multiset(
        plan_mix(docs, queries.round_robin_weights)
    )


def test_handles_high_cardinality_sources(spark):
    source_expr = "if(id % 3 = 0, 'hot', concat('host', id)) AS source"
    docs = spark.range(160_000).selectExpr(
        "id AS doc_id", "repeat('w ', int(1 + id % 7)) AS text", source_expr
    )
    planned_df = plan_mix(docs, queries.round_robin_weights)
    assert "Broadcast" not in get_physical_plan(planned_df)
    rows = planned_df.drop("text").collect()

    source_sizes = {row.source: row.source_size for row in rows}
    assert (len(rows), len(source_sizes)) == (160_000, 106_667)
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    caps = {source: 3 * size for source, size in source_sizes.items()}
    targets = redistribute_until_feasible(caps, weights, sum(row.size for row in rows))
    assert all(row.target == float(targets[row.source]) for row in rows)
    assert max(compute_target_deviations(rows).values()) <= 4


def test_sources_meet_their_targets_in_whole_and_fractional_epochs(docs):
    rows = plan_mix(docs, {"hot": 1, "mid": 1, "rare": 1}).collect()
    copies = {
        source: {row.copies for row in rows if row.source == source}
        for source in ("hot", "mid", "rare")
    }
    assert copies == {"hot": {0, 1}, "mid": {2, 3}, "rare": {3}}
    assert max(compute_target_deviations(rows).values()) <= 100


def test_mix_is_deterministic_per_seed_and_does_not_shuffle_text(docs):
    weights = {"hot": 1, "mid": 1}
    mixed_df = mix_sources(docs, weights)
    assert "Exchange hashpartitioning" not in get_physical_plan(mixed_df)
    planned_rows = plan_mix(docs.repartition(3), weights).collect()
    assert collect_multiset(mixed_df) == +Counter(
        {row[:3]: row.copies for row in planned_rows}
    )
    assert {row.copies for row in planned_rows if row.source == "rare"} == {0}
    assert collect_multiset(mixed_df) != collect_multiset(
        mix_sources(docs, weights, MixSpec(seed=1))
    )


def test_texts_without_words_are_not_repeated_beyond_the_cap(spark):
    rows = [(doc_id, None, "rare") for doc_id in range(50)] + [
        (50, "one", "rare"),
        (51, "w " * 1000, "common"),
    ]
    planned_df = plan_mix(
        create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), {"rare": 1, "common": 1}
    )
    assert {row.copies for row in planned_df.filter("source = 'rare'").collect()} == {3}


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "blank"),
        (2, " \n", "blank"),
        (3, "a\u00a0b c", None),
        (None, "w " * 100_000, "é"),
    ]
    rows += [(4, "x y z", "Z")] * 2
    docs = add_conflicting_columns(
        create_df(spark, rows, SOURCE_DOCUMENT_SCHEMA), "size", "target", "cut"
    )
    planned_rows = plan_mix(docs, queries.round_robin_weights).collect()
    assert preserves_conflicting_columns(planned_rows)
    assert [(row.size, row.target, row.copies) for row in planned_rows] == [
        *[(0, 0, 0)] * 2,
        (2, 6, 3),
        (100_000, 99_984, 1),
        *[(3, 18, 3)] * 2,
    ]
    assert mix_sources(
        create_df(spark, [], SOURCE_DOCUMENT_SCHEMA), queries.round_robin_weights
    ).isEmpty()


def test_query_targets_match_water_filling_reference(spark, larger_sample_dir):
    docs = read_sample_rows(larger_sample_dir, "documents")
    source_sizes = Counter()
    doc_sizes = {
        doc["doc_id"]: len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"]))
        for doc in docs
    }
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = redistribute_until_feasible(
        {source: 3 * size for source, size in source_sizes.items()},
        weights,
        source_sizes.total(),
    )

    rows = queries.source_mix(spark, larger_sample_dir).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (
            doc["doc_id"],
            doc_sizes[doc["doc_id"]],
            source_sizes[doc["source"]],
            float(targets[doc["source"]]),
        )
        for doc in docs
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in rows)
    assert all(
        deviation <= 0.02 * targets[source]
        for source, deviation in compute_target_deviations(rows).items()
    )
