import math
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from riskscreen.errors import InvalidDataError
from riskscreen.llm import queries, tokens
from riskscreen.llm.packing import (
    SHARD_SHIFT,
    BestFitPacker,
    assemble_sequences,
    pack_best_fit,
)
from riskscreen.llm.tokens import tokenize_documents, tokenizer_file
from tests.llm.support import (
    collect_multiset,
    create_df,
    preserves_conflicting_columns,
    read_sample_rows,
    add_conflicting_columns,
)

EDGE_CASE_TEXTS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "It's ΟΔΟΣ İstanbul e\u0301 \u0301x a\u00a0b\u2003c\x1fd 123 😀漢字"),
    (5, "a ~ b~ ~~ <|endoftext|> c<|startoftext|>d"),
    (6, "very long " * 5000),
    (7, "twice"),
    (7, "twice"),
    (None, "x" * 3000),
    (8, "a " * 15),
]


def expected_chunks(rows, vocabulary, chunk_size):
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), chunk_size)):
            yield doc_id, chunk_index, start, len(
                token_ids[start : start + chunk_size]
            ), token_ids[start : start + chunk_size].tobytes()


def count_gapless_sequences(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length or 0
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize("capacity", [1, 16, 100])
def test_segment_tree_finds_best_fit_sequence(capacity):
    rng = random.Random(capacity)
    packer = BestFitPacker(capacity)
    remaining_capacity = {}
    for length in (rng.randint(0, capacity) for _ in range(2000)):
        best_fit_capacity = min(
            (
                remaining
                for remaining in remaining_capacity.values()
                if remaining >= length
            ),
            default=None,
        )
        sequence_id, offset = packer.place(length)
        assert remaining_capacity.get(
            sequence_id
        ) == best_fit_capacity and offset == capacity - remaining_capacity.get(
            sequence_id, capacity
        )
        remaining_capacity[sequence_id] = capacity - offset - length


@pytest.mark.parametrize(
    ("vocabulary", "by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_chunks_match_full_text_tokenization(spark, vocabulary, by_word):
    docs = add_conflicting_columns(
        create_df(spark, EDGE_CASE_TEXTS), "piece", "ids"
    ).coalesce(3)
    chunks_df = tokenize_documents(docs, tokenizer_file(vocabulary), 16, 1, by_word)
    assert collect_multiset(chunks_df) == Counter(
        expected_chunks(EDGE_CASE_TEXTS, vocabulary, 16)
    )


def test_assembled_sequences_contain_every_chunk(spark):
    chunks_df = tokenize_documents(
        create_df(spark, EDGE_CASE_TEXTS).coalesce(1),
        tokenizer_file(queries.VOCABULARY_FILE),
        64,
        1,
        True,
    )
    packed_df = pack_best_fit(chunks_df, 64, shard_pieces=50)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id].ids[
                4 * row.offset : 4 * (row.offset + row.length)
            ]
            == row.ids
        )
        assert row.offset in sequences[row.sequence_id].offsets


def test_sharding_overhead_is_about_one_sequence_per_shard(spark):
    lengths = (
        np.random.default_rng(3).lognormal(4, 1, 8000).clip(1, 512).astype(int).tolist()
    )
    rows = pack_best_fit(
        create_df(spark, zip(lengths), "length int"), 512, shard_pieces=2000
    ).collect()
    assert Counter(row.length for row in rows) == Counter(lengths)
    assert count_gapless_sequences(rows, 512) <= math.ceil(sum(lengths) / 512) + 4


def test_ties_are_broken_by_input_order_regardless_of_shuffle_order(spark):
    chunks_df = spark.range(0, 600, numPartitions=7).selectExpr("id", "5 AS length")
    ids_by_shard = defaultdict(list)
    for row in (
        pack_best_fit(chunks_df, 10, shard_pieces=200)
        .orderBy("sequence_id", "offset")
        .collect()
    ):
        ids_by_shard[row.sequence_id >> SHARD_SHIFT].append(row.id)
    assert len(ids_by_shard) == 3 and all(
        ids == sorted(ids) for ids in ids_by_shard.values()
    )


def test_handles_edge_case_chunks(spark):
    chunks_df = add_conflicting_columns(
        create_df(spark, zip([None, 0, 4, 4, 4, 8]), "length int"),
        "sequence_id",
        "OFFSET",
    )
    rows = pack_best_fit(chunks_df, 8).collect()
    assert (
        len(rows) == 6
        and count_gapless_sequences(rows, 8) == 3
        and preserves_conflicting_columns(rows)
    )
    with pytest.raises(InvalidDataError):
        pack_best_fit(chunks_df, 7)
    assert queries.packing_manifest(create_df(spark, [])).isEmpty()


def test_query_packs_all_documents_near_the_lower_bound(spark, larger_sample_dir):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_sample_rows(larger_sample_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(docs, queries.VOCABULARY_FILE, 4096)
    ]
    rows = queries.packed_documents(spark, larger_sample_dir).collect()
    assert sorted(row[:5] for row in rows) == sorted(expected)
    assert (
        count_gapless_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "MEMORY_BYTES", 100)
    encoder = tokens._CachingEncoder(
        Path(tokenizer_file(queries.VOCABULARY_FILE)).read_text("utf-8")
    )
    for texts in (pa.array([text or "", "twice"]) for _, text in EDGE_CASE_TEXTS * 2):
        assert [ids.tolist() for ids in encoder.by_word(texts)] == [
            ids.tolist() for ids in encoder.whole(texts)
        ]
