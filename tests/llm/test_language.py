"""Language identification tests using synthetic languages, each with its own set of syllables."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscreen.llm import byte_network, language, queries
from riskscreen.llm.language import (
    LanguageTrainingSpec,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.support import (
    collect_multiset,
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    read_sample_rows,
    add_conflicting_columns,
)

LABELLED_DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string"
SYLLABLES = {
    "ka": ["ka", "to", "mi"],
    "ak": ["ak", "ot", "im"],
    "ру": ["ру", "ск", "ий"],
}


def generate_text(rng, lang, n_words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(n_words))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(15)
    langs = rng.choices(list(SYLLABLES), [90, 8, 2], k=2000)
    return create_df(
        spark,
        (
            (doc_id, generate_text(rng, lang, 30), lang)
            for doc_id, lang in enumerate(langs)
        ),
        LABELLED_DOCUMENT_SCHEMA,
    )


@pytest.fixture(scope="module")
def model(docs):
    return fit_language_model(docs, spec=LanguageTrainingSpec(max_rows=90, steps=150))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(16)
    network = byte_network.ByteNetwork(
        *(param.astype(float) for param in byte_network.init_network(3, 2, rng))
    )
    windows = rng.integers(0, 257, (20, 6))
    labels = np.arange(6) % 3

    def compute_loss(net):
        return -np.log(
            byte_network.softmax(net.logits(windows))[np.arange(6), labels]
        ).mean()

    for name, gradient in network.gradients(windows, labels)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss(
            network._replace(**{name: getattr(network, name) + step})
        ) - compute_loss(network)
        assert loss_delta == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_sample_is_bounded_balanced_and_independent_of_partitioning(docs):
    labelled_df = docs.withColumnRenamed("doc_id", "id")
    spec = LanguageTrainingSpec(max_rows=90)
    sample = language._sample_excerpts(labelled_df, spec)
    assert (
        sample.num_rows <= 90
        and min(map(sample["lang"].to_pylist().count, SYLLABLES)) >= 15
    )
    assert sample == language._sample_excerpts(labelled_df.repartition(3), spec)


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(17)
    texts = [generate_text(rng, lang, 4) for lang in SYLLABLES] + [
        generate_text(rng, "ka", 2000) + generate_text(rng, "ak", 400_000)
    ]
    predictions_df = identify_languages(create_df(spark, enumerate(texts)), model).drop(
        "text"
    )
    assert [row.lang_pred for row in predictions_df.collect()] == [*SYLLABLES, "ak"]
    assert get_physical_plan(predictions_df).count("ArrowEvalPython") == 1


def test_mixed_text_is_labelled_with_dominant_language_and_kept(spark, model):
    rng = random.Random(20)
    # Each Cyrillic word has about twice the bytes of the others, so the byte fractions are 0.40, 0.30 and 0.30.
    docs = create_df(
        spark,
        [
            (
                1,
                " ".join(
                    [
                        generate_text(rng, "ka", 400),
                        generate_text(rng, "ak", 300),
                        generate_text(rng, "ру", 160),
                    ]
                ),
            )
        ],
    )
    (row,) = identify_languages(docs, model).collect()
    assert (row.lang_pred, row.score) == ("ka", pytest.approx(0.4, abs=0.03))
    assert filter_known_languages(docs, model).count() == 1


def test_filter_rejects_unknown_scripts_and_keeps_sample_corpus(
    spark, larger_sample_dir
):
    docs = queries.read_corpus_table(spark, larger_sample_dir, "documents")
    sentences = [
        "这是一个简单的句子。",
        "Это простое предложение. ",
        "Αυτή είναι μια πρόταση. ",
        "هذه جملة بسيطة. ",
    ]
    model = fit_language_model(docs)
    assert filter_known_languages(
        create_df(spark, enumerate(20 * sentence for sentence in sentences)), model
    ).isEmpty()
    assert filter_known_languages(docs, model).count() >= 0.995 * docs.count()


def test_handles_edge_case_rows(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ² ... 😀"),
        (None, "katomi tomika"),
        (None, "katomi tomika"),
    ]
    docs = add_conflicting_columns(create_df(spark, rows), "score", "lang_pred")
    predictions = identify_languages(docs, model).collect()
    assert [(row.lang_pred, round(row.score)) for row in predictions] == [
        ("und", 0)
    ] * 3 + [("ka", 1)] * 2
    assert (
        preserves_conflicting_columns(predictions)
        and filter_known_languages(docs, model).collect() == docs.collect()[3:]
    )
    assert filter_known_languages(docs, model, min_confidence=1.1).isEmpty()
    assert identify_languages(create_df(spark, []), model).isEmpty()


def test_model_without_labels_predicts_und_and_drops_only_texts_without_letters(spark):
    docs = create_df(
        spark,
        [(1, "words", None), (2, None, "ka"), (3, "123", "ka")],
        LABELLED_DOCUMENT_SCHEMA,
    )
    model = fit_language_model(docs)
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_known_languages(docs, model).collect()] == [1]


def test_query_is_accurate_on_held_out_documents_without_label_leakage(
    spark, larger_sample_dir, tmp_path
):
    true_labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_sample_rows(larger_sample_dir, "documents")
    }
    held_out_ids = [
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    ]
    result_df = queries.document_languages(spark, larger_sample_dir)
    rows = result_df.filter("held_out").collect()
    assert sorted(row.doc_id for row in rows) == sorted(held_out_ids)
    assert np.mean([row.lang_pred == true_labels[row.doc_id] for row in rows]) >= 0.98

    corrupted_label = F.when(F.col("doc_id").isin(held_out_ids), "wrong").otherwise(
        F.col("lang")
    )
    docs = queries.read_corpus_table(spark, larger_sample_dir, "documents").withColumn(
        "lang", corrupted_label
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_multiset(
        queries.document_languages(spark, str(tmp_path))
    ) == collect_multiset(result_df)
