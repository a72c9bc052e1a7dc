import numpy as np
import pytest

from riskscreen.llm import queries, queries_sql, vector_search
from riskscreen.llm.vector_search import top_k_inner_products
from tests.llm.support import (
    collect_multiset,
    create_df,
    run_sql_as_multiset,
    add_conflicting_columns,
)

INTEGER_VECTOR_SCHEMA = "vec_id bigint, embedding array<bigint>"
DOUBLE_VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(vectors, query_ids, k):
    for query_id in query_ids:
        ranked = sorted(
            (-(vectors[query_id] @ vector), item_id)
            for item_id, vector in enumerate(vectors)
            if item_id != query_id
        )
        yield from (
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(ranked[:k], 1)
        )


def generate_skewed_vectors(count):
    rng = np.random.default_rng(1)
    return (
        rng.normal(size=(count, 12))
        * 0.7 ** np.arange(12)
        * rng.lognormal(3, 1, (count, 1))
    )


@pytest.mark.parametrize("kind", ["uneven", "tied", "beyond doubles"])
def test_blocked_search_with_pruning_matches_brute_force(spark, kind):
    small_vectors = np.random.default_rng(2).integers(-1, 2, (600, 4))
    vectors = {
        "uneven": generate_skewed_vectors(600).astype(int),
        "tied": small_vectors,
        "beyond doubles": small_vectors + 10**9,
    }[kind]
    vectors[400:] = vectors[0]
    items_df = create_df(spark, enumerate(vectors.tolist()), INTEGER_VECTOR_SCHEMA)
    result_df = top_k_inner_products(
        items_df.filter("vec_id % 7 = 0"), items_df, 5, block_values=600
    )
    assert sorted(collect_multiset(result_df).elements()) == list(
        brute_force_top_k(vectors, range(0, 600, 7), 5)
    )


def test_float_vector_scores_match_brute_force(spark):
    vectors = generate_skewed_vectors(200)
    items_df = create_df(spark, enumerate(vectors.tolist()), DOUBLE_VECTOR_SCHEMA)
    actual = sorted(
        top_k_inner_products(items_df.filter("vec_id < 10"), items_df, 3).collect()
    )
    assert np.allclose(actual, list(brute_force_top_k(vectors, range(10), 3)))


def test_pruning_skips_exact_scoring_for_most_pairs(monkeypatch):
    vectors = generate_skewed_vectors(5000)
    scored_counts = []
    exact_scores = vector_search._exact_scores
    monkeypatch.setattr(
        vector_search,
        "_exact_scores",
        lambda *args: scored_counts.append(len(args[2])) or exact_scores(*args),
    )
    rotated = vector_search._rotate(
        np.arange(5000), vectors, *vector_search._singular_basis(vectors)
    )
    vector_search._scan_top_k(
        rotated.take(slice(100)), rotated.take(np.argsort(-rotated.length)), 5, True
    )
    assert sum(scored_counts) < 0.02 * 100 * 5000


def test_handles_invalid_duplicate_and_variable_length_vectors(spark):
    invalid_rows = [
        (5, None),
        (6, [1.0, None]),
        (7, [float("nan"), 1.0]),
        (8, [float("inf")]),
        (9, [1e200]),
        (None, [9.0]),
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (1, [3.0]),
        (2, []),
        (3, [0.0, 1.0, 7.0]),
        (3, [-1.0, 0.0]),
    ]
    items_df = add_conflicting_columns(
        create_df(spark, valid_rows + invalid_rows, DOUBLE_VECTOR_SCHEMA),
        "score",
        "rank",
        "vector",
    )
    result_df = top_k_inner_products(
        items_df.filter("vec_id = 0 OR vec_id >= 5"), items_df, 5
    )
    assert sorted(result_df.collect()) == [
        (0, 1, 1, 3.0),
        (0, 2, 3, 2.0),
        (0, 3, 2, 0.0),
    ]
    assert top_k_inner_products(
        items_df.filter("vec_id = 0"), items_df, 1, skip_own_id=False
    ).collect() == [(0, 1, 0, 5.0)]


def test_empty_queries_or_items_return_no_rows(spark):
    nonempty_df = create_df(spark, [(0, [1])], INTEGER_VECTOR_SCHEMA)
    empty_df = create_df(spark, [], INTEGER_VECTOR_SCHEMA)
    assert (
        top_k_inner_products(nonempty_df, empty_df, 5).isEmpty()
        and top_k_inner_products(empty_df, nonempty_df, 5).isEmpty()
    )


def test_query_matches_sql(spark, sample_dir):
    assert collect_multiset(
        queries.nearest_embeddings(spark, sample_dir)
    ) == run_sql_as_multiset(queries_sql.NEAREST_EMBEDDINGS, sample_dir)


def test_query_floors_components_and_skips_invalid_vectors(spark, tmp_path):
    rows = [
        (0, [1.0, -0.001]),
        (1, [0.5, 0.5]),
        (2, [float("nan"), 1.0]),
        (3, [float("-inf"), 1.0]),
        (50, [None, 1.0]),
    ]
    create_df(spark, rows, "vec_id bigint, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert queries.nearest_embeddings(spark, str(tmp_path)).collect() == [
        (0, 1, 1, 256 * 128 - 128)
    ]


def test_query_includes_large_magnitude_vectors_and_clamps_scores_to_long_range(
    spark, tmp_path
):
    rows = [
        (0, [2.0**40, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e30, 0.0]),
        (3, [-(2.0**40), 0.0]),
    ]
    create_df(spark, rows, DOUBLE_VECTOR_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = [
        row[2:]
        for row in sorted(queries.nearest_embeddings(spark, str(tmp_path)).collect())
    ]
    assert actual == [(2, 2**63 - 1), (1, 2**56), (3, 1 - 2**63)]
