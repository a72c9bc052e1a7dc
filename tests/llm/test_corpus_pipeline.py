import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from riskscreen.llm.queries import TABLES
from riskscreen.session import materialize
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    generate_random_words,
    read_sample_rows,
    add_conflicting_columns,
)


def collect_pipeline_outputs(spark, docs_df):
    outputs = []
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        outputs.append(docs_df)
    return outputs


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(19)
    base_text, other_text, null_id_text, long_text = (
        " ".join(generate_random_words(rng, n)) for n in (100, 100, 100, 3000)
    )
    rows = [
        (1, None, "xx", "a", None),
        (2, "", "xx", "a", 0),
        (3, "123 !!!", "xx", "a", 7),
        (4, base_text, "xx", "a", 1),
        (5, base_text.upper(), None, "a", 1),
        (6, base_text + " more", "xx", "a", 1),
        (7, other_text, "xx", None, 1),
        (7, other_text, "xx", None, 1),
        (None, null_id_text, "xx", "a", 1),
        (8, long_text, "xx", "b", 1),
    ]
    docs_df = create_df(spark, rows, TABLES["documents"]).withColumn(
        "tags", F.create_map(F.lit("k"), F.lit(1))
    )
    docs_df = add_conflicting_columns(
        docs_df, "score", "kept", "size", "copies", "length", "tie_break"
    )
    *intermediate_dfs, packed_df = collect_pipeline_outputs(spark, docs_df)

    expected_mix_counts = {5: 3, 7: 3, None: 3, 8: 1}
    assert [ids(df) for df in intermediate_dfs] == [
        Counter([4, 5, 6, 7, 7, None, 8]),
        Counter([5, 6, 7, None, 8]),
        Counter([5, 7, None, 8]),
        expected_mix_counts,
    ]
    assert all(
        df.dtypes == docs_df.dtypes and preserves_conflicting_columns(df.collect())
        for df in intermediate_dfs
    )
    assert ids(packed_df.filter("piece = 0")) == expected_mix_counts


def test_empty_input_produces_empty_outputs(spark):
    assert all(
        df.isEmpty()
        for df in collect_pipeline_outputs(
            spark, create_df(spark, [], TABLES["documents"])
        )
    )


def test_packs_sample_corpus_without_duplicate_texts(spark, sample_dir):
    text_by_id = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows(sample_dir, "documents")
    }
    id_counts = ids(corpus_pipeline.run(spark, sample_dir).filter("piece = 0"))
    assert (
        len({text_by_id[doc_id] for doc_id in id_counts})
        == len(id_counts)
        > len(text_by_id) / 3
    )
    assert max(id_counts.values()) <= 3
