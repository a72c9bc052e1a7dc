import random
from collections import Counter, defaultdict
from contextlib import contextmanager, nullcontext

import pytest
from pyspark.sql import functions as F

from riskscreen.llm import exact_dedup, queries, queries_sql
from riskscreen.llm.exact_dedup import (
    FingerprintSpec,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from riskscreen.llm.frames import scratch_tables
from riskscreen.session import materialize
from tests.llm.support import (
    collect_multiset,
    create_df,
    preserves_conflicting_columns,
    measure_shuffle_bytes,
    count_shuffles_by_column,
    run_sql_as_multiset,
    add_conflicting_columns,
)


def brute_force_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return Counter(
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in groups.values()
        for doc_id in ids
    )


@pytest.fixture
def fixed_plans(spark):
    """Return a session with AQE and auto-broadcast joins disabled, so small tables are planned like large ones."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def scratch_steps(monkeypatch):
    """Capture the DataFrames written to scratch tables."""
    captured_dfs = []

    @contextmanager
    def capture_scratch_tables(spark, purpose):
        with scratch_tables(spark, purpose) as store:
            yield lambda df: captured_dfs.append(df) or store(df)

    monkeypatch.setattr(exact_dedup, "scratch_tables", capture_scratch_tables)
    return captured_dfs


@pytest.mark.parametrize("chunk_bytes", [3, 4096])
def test_combined_chunk_hashes_match_full_text_polynomial_hash(spark, chunk_bytes):
    texts = ["", "abc", "Abcd", "é😀\0" * 20]
    spec = FingerprintSpec(chunk_bytes=chunk_bytes)
    keyed_df = create_df(spark, enumerate(texts)).selectExpr(
        "doc_id AS key", "0 AS row", "text"
    )
    with scratch_tables(spark, "test") as store:
        actual = [
            row.fingerprint
            for row in sorted(
                exact_dedup._compute_fingerprints(keyed_df, spec, store).collect()
            )
        ]
    for fingerprint, text_bytes in zip(
        actual, (text.encode().lower() for text in texts), strict=True
    ):
        polynomial = sum(
            byte * exact_dedup.HASH_BASE**offset
            for offset, byte in enumerate(text_bytes)
        )
        assert fingerprint == (
            len(text_bytes),
            *(polynomial % prime for prime in spec.primes),
        )


def test_fingerprint_collisions_do_not_merge_distinct_texts(spark):
    rng = random.Random(7)
    rows = [(n, "same start " + "".join(rng.choices("acA", k=2))) for n in range(300)]
    weak_spec = FingerprintSpec(chunk_bytes=4, primes=(2,))
    assert collect_multiset(
        find_exact_duplicates(create_df(spark, rows), spec=weak_spec)
    ) == brute_force_dedup(rows)


def test_handles_long_mixed_case_and_null_texts(spark):
    long_text = "Long text é. " * 100_000
    texts = [
        long_text + "a",
        long_text.replace("L", "l") + "A",
        long_text + "b",
        None,
        "",
        " ",
        "É",
        "é",
        *["hot"] * 500,
    ]
    docs_df = create_df(spark, enumerate(texts))
    assert collect_multiset(find_exact_duplicates(docs_df)) == brute_force_dedup(
        enumerate(texts)
    )
    case_sensitive_df = find_exact_duplicates(
        docs_df.filter("doc_id < 3"), spec=FingerprintSpec(ignore_case=False)
    )
    assert case_sensitive_df.filter("kept").count() == 3


def test_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a"), (1, "a"), (None, "b"), (2, "c"), (2, "c"), (2, "d"), (3, "d")]
    docs_df = add_conflicting_columns(create_df(spark, rows), "kept", "fingerprint")
    report = find_exact_duplicates(docs_df).collect()
    expected = [
        (None, 1, 2, False),
        (1, 1, 2, True),
        (None, None, 1, True),
        (2, 3, 2, False),
        (3, 3, 2, True),
    ]
    expected += [(2, 2, 2, True)] * 2
    assert Counter(
        (row.doc_id, row.keep_id, row.group_size, row.kept) for row in report
    ) == Counter(expected)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and preserves_conflicting_columns(
        report
    )
    assert collect_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        [(1, "a"), (None, "b"), (2, "c"), (3, "d")]
    )


def test_fetches_candidates_without_shuffling_corpus(fixed_plans, scratch_steps):
    rows = [(n, f"text {n % 90}") for n in range(100)]
    assert collect_multiset(
        find_exact_duplicates(materialize(create_df(fixed_plans, rows), "t"))
    ) == brute_force_dedup(rows)
    assert scratch_steps and not any(
        count_shuffles_by_column(df)["text"] for df in scratch_steps
    )


def test_shuffles_each_candidate_only_once(fixed_plans, monkeypatch):
    shuffle_bytes = []

    def store(df):
        shuffle_bytes.append(measure_shuffle_bytes(df))
        return materialize(df, "t")

    monkeypatch.setattr(
        exact_dedup, "scratch_tables", lambda spark, purpose: nullcontext(store)
    )
    rows = [(n, f"{n // 2:05}" * 2000) for n in range(40)]
    assert collect_multiset(
        find_exact_duplicates(materialize(create_df(fixed_plans, rows), "t"))
    ) == brute_force_dedup(rows)
    assert 400_000 < sum(shuffle_bytes) < 480_000


def test_handles_duplicate_representatives_in_small_and_large_groups(spark):
    rows = [
        (1, "a"),
        (2, "c"),
        *[(3, "a")] * 3,
        *((n, ("aa", "cc")[n % 2]) for n in range(100)),
        *[(100, "aa")] * 70,
    ]
    docs_df = create_df(spark, rows).repartition(4)
    assert collect_multiset(
        find_exact_duplicates(docs_df, spec=FingerprintSpec(primes=(2,)))
    ) == brute_force_dedup(rows)


def test_splits_candidates_into_bounded_broadcasts(
    fixed_plans, scratch_steps, monkeypatch
):
    broadcast_sizes = []
    original_broadcast = F.broadcast
    monkeypatch.setattr(
        F,
        "broadcast",
        lambda df: broadcast_sizes.append(df.count()) or original_broadcast(df),
    )
    rows = [(n, f"text {n // 2}") for n in range(400)]
    docs_df = materialize(create_df(fixed_plans, rows).repartition(20, "doc_id"), "t")
    assert collect_multiset(
        find_exact_duplicates(docs_df, spec=FingerprintSpec(broadcast_bytes=8000))
    ) == brute_force_dedup(rows)
    assert len(broadcast_sizes) > 3 and max(broadcast_sizes) < 100
    assert not any(count_shuffles_by_column(df)["text"] for df in scratch_steps)


@pytest.mark.parametrize("broadcast_bytes", [0, 500, 1 << 20])
def test_handles_edge_cases_and_collisions_across_files(
    spark, tmp_path, broadcast_bytes
):
    rows_by_dir = {
        "a b": [(None, "a"), (2, "c"), (4, None)],
        "100%é": [(1, "A"), (2, "c"), (None, "")],
        "crowded": [
            (2, "a"),
            (2, "c"),
            (None, "C"),
            (5, "aa"),
            (6, "cc"),
            (7, "CC"),
            (8, "Cc"),
            (9, "alone"),
        ],
    }
    for name, rows in rows_by_dir.items():
        create_df(spark, rows).coalesce(1).write.parquet(str(tmp_path / name))
    docs_df = spark.read.parquet(*(str(tmp_path / name) for name in rows_by_dir))
    weak_spec = FingerprintSpec(primes=(2,), broadcast_bytes=broadcast_bytes)
    expected = [
        (None, 2, 3, False),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (None, 2, 4, False),
        *[(2, 2, 4, True)] * 3,
    ]
    expected += [(None, 4, 2, False), (4, 4, 2, True), (5, 5, 1, True), (9, 9, 1, True)]
    expected += [(6, 8, 3, False), (7, 8, 3, False), (8, 8, 3, True)]
    assert collect_multiset(find_exact_duplicates(docs_df, spec=weak_spec)) == Counter(
        expected
    )


def test_document_key_hash_collisions_do_not_split_groups(spark, monkeypatch):
    constant_hash_key = F.struct(
        F.col("doc_id").alias("id"), F.lit(0).alias("hash")
    ).alias("key")
    monkeypatch.setattr(
        exact_dedup, "document_key", lambda *column_names: constant_hash_key
    )
    rows = list(enumerate(["a", "b", "a", "b", "c"]))
    assert collect_multiset(
        find_exact_duplicates(materialize(create_df(spark, rows), "t"))
    ) == brute_force_dedup(rows)


def test_preserves_input_columns_named_file_and_metadata(spark):
    docs_df = materialize(
        create_df(spark, [(1, "a"), (2, "a")]).selectExpr(
            "*", "'f' AS file", "'m' AS _metadata"
        ),
        "t",
    )
    assert collect_multiset(find_exact_duplicates(docs_df)) == Counter(
        [(1, "f", "m", 2, 2, False), (2, "f", "m", 2, 2, True)]
    )
    assert drop_exact_duplicates(docs_df).collect() == [(2, "a", "f", "m")]


def test_empty_input_produces_empty_output(spark):
    assert find_exact_duplicates(create_df(spark, [])).isEmpty()


def test_query_matches_sql(spark, larger_sample_dir):
    expected = run_sql_as_multiset(queries_sql.EXACT_DUPLICATES, larger_sample_dir)
    assert (
        collect_multiset(queries.exact_duplicates(spark, larger_sample_dir)) == expected
    )
