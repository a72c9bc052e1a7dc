import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from riskscreen.llm import frames, near_dedup, queries
from riskscreen.llm.components import connected_components
from riskscreen.llm.frames import scratch_tables
from riskscreen.llm.minhash import SimilaritySpec, minhash_signature
from riskscreen.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    collect_multiset,
    create_df,
    preserves_conflicting_columns,
    generate_random_words,
    read_sample_rows,
    add_conflicting_columns,
)


def build_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows, shingle_size):
    shingle_sets = {doc_id: build_shingles(text, shingle_size) for doc_id, text in rows}

    def meets_jaccard_threshold(left, right):
        intersection_size = len(left & right)
        return intersection_size and 100 * intersection_size >= 80 * (
            len(left) + len(right) - intersection_size
        )

    component_ids = find_connected_components(
        shingle_sets,
        (
            pair
            for pair in combinations(shingle_sets, 2)
            if meets_jaccard_threshold(*map(shingle_sets.get, pair))
        ),
    )
    return Counter(
        (doc_id, len(shingles), component_ids[doc_id], doc_id == component_ids[doc_id])
        for doc_id, shingles in shingle_sets.items()
    )


@pytest.mark.parametrize("lane_rows", [frames.LANE_ROWS, 4])
def test_clusters_chains_and_shared_passages_match_brute_force(
    spark, monkeypatch, lane_rows
):
    monkeypatch.setattr(frames, "LANE_ROWS", lane_rows)
    rng = random.Random(8)
    base = generate_random_words(rng, 200)
    chain = generate_random_words(rng, 700)
    passage = generate_random_words(rng, 70)
    texts = [
        [word if rng.random() > 0.022 else f"x{n}" for word in base] for n in range(250)
    ]
    texts += [chain[start : start + 100] for start in range(0, 600, 10)]
    texts += [
        passage + generate_random_words(rng, rng.randint(5, 40)) for _ in range(150)
    ]
    texts += [texts[0]] * 150
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]
    assert collect_multiset(
        find_near_duplicates(create_df(spark, rows), block_nodes=8)
    ) == brute_force_near_dedup(rows, 5)


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    rng, tile_sizes = random.Random(20), []
    passage = generate_random_words(rng, 100)
    original_screened_pairs = near_dedup._screened_pairs
    rows = [
        (doc_id, " ".join(passage + generate_random_words(rng, rng.randint(14, 60))))
        for doc_id in range(2000)
    ]

    def record_tile_sizes(tiles, spec):
        tile_sizes.extend(len(tile.members) for tile in tiles.collect())
        return original_screened_pairs(tiles, spec)

    monkeypatch.setattr(near_dedup, "_screened_pairs", record_tile_sizes)
    assert find_near_duplicates(create_df(spark, rows), block_nodes=8).filter(
        "kept"
    ).count() == len(rows)
    assert sum(tile_sizes) < len(rows) / 10


def test_deduplicates_pairs_at_but_not_below_similarity_threshold(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(0, 1200, 2):
        words = generate_random_words(rng, 104)
        rows += [
            (doc_id, " ".join(words)),
            (doc_id + 1, " ".join(words[: 84 if doc_id % 4 else 83])),
        ]
    duplicates_df = find_near_duplicates(create_df(spark, rows)).filter("NOT kept")
    assert sorted(row.doc_id for row in duplicates_df.collect()) == list(
        range(3, 1200, 4)
    )


def test_half_key_collision_rate_matches_theory(spark):
    rng = random.Random(10)
    spec = SimilaritySpec(shingle_words=1)
    pairs = [
        (" ".join(words), " ".join(words[:80]))
        for words in (generate_random_words(rng, 100) for _ in range(2000))
    ]
    half_key_cols = [minhash_signature(F.col(name), spec)["halves"] for name in "ab"]
    collisions_df = create_df(spark, pairs, "a string, b string").select(
        F.size(F.array_intersect(*half_key_cols)).alias("n")
    )
    mean, variance = collisions_df.agg(F.avg("n"), F.variance("n")).first()
    collision_prob = 0.8**spec.hashes_per_half
    assert (
        abs(mean - spec.half_keys * collision_prob) < 0.2
        and abs(variance - spec.half_keys * collision_prob * (1 - collision_prob)) < 0.7
    )
    assert spec.miss_probability(0.8) < 2e-5


def test_handles_short_long_and_null_texts(spark):
    long_doc_words = generate_random_words(random.Random(11), 60_000)
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tb\r\n",
        "b a",
        "a\u00a0b",
        "É",
        "é",
        "a " * 9,
        "a " * 5,
        "a " * 4,
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[5000:]),
        " ".join(long_doc_words[:30_000]),
    ]
    assert collect_multiset(
        find_near_duplicates(create_df(spark, enumerate(texts)))
    ) == brute_force_near_dedup(enumerate(texts), 5)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a"),
        (1, "a"),
        (None, "b"),
        (2, "c"),
        (2, "c"),
        (2, "d"),
        (0, "d"),
        (5, None),
        (5, None),
    ]
    docs = add_conflicting_columns(create_df(spark, rows), "kept", "size", "first")
    report_rows = find_near_duplicates(docs).collect()
    expected = [
        (None, 1, False),
        (1, 1, True),
        (None, None, True),
        (2, 0, False),
        (0, 0, True),
    ]
    expected += [(2, 2, True), (5, 5, True)] * 2
    assert Counter(
        (row.doc_id, row.component_id, row.kept) for row in report_rows
    ) == Counter(expected)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and preserves_conflicting_columns(
        report_rows
    )
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(1, "a"), (None, "b"), (2, "c"), (0, "d"), (5, None)]
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(create_df(spark, [])).isEmpty()


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(12).sample(range(400), 400)
    edges = [*pairwise(nodes[:200]), *((nodes[200], node) for node in nodes[201:])]
    edges_df = create_df(
        spark, ((max(edge), min(edge)) for edge in edges), "node bigint, parent bigint"
    )
    with scratch_tables(spark, "test") as store:
        actual = collect_multiset(connected_components(edges_df, store))
    assert actual == Counter(
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    )


def test_query_matches_brute_force(spark, larger_sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(larger_sample_dir, "documents")
    ]
    assert collect_multiset(
        queries.near_duplicates(spark, larger_sample_dir)
    ) == brute_force_near_dedup(rows, 4)
