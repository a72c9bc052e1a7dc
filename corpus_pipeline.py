"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage reads the previous stage's Parquet output, so losing an executor recomputes at most part of one
stage. All stages except the last preserve the input columns, including extra columns with any name.
Empty input produces empty output at every stage, and texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from riskscreen.llm.exact_dedup import drop_exact_duplicates
from riskscreen.llm.language import fit_language_model, filter_known_languages
from riskscreen.llm.mixing import mix_sources
from riskscreen.llm.near_dedup import drop_near_duplicates
from riskscreen.llm.queries import (
    packing_manifest,
    read_corpus_table,
    round_robin_weights,
)
from riskscreen.session import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one or more of the languages learned from the ``lang`` labels of ``docs``.

    Null texts and texts without letters are dropped. A null label does not exclude a row, and duplicates are kept.
    """
    return filter_known_languages(docs, fit_language_model(docs))


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep the row with the largest id (null ids rank lowest).

    Null and empty texts are treated as equal, and identical rows collapse to one.
    """
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster (nulls last).

    Null texts and texts without words are all kept, and identical rows collapse to one.
    """
    return drop_near_duplicates(docs)


def mix_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times, with the same id) to match the target source weights.

    A null source is a separate source, a null text counts as zero words, and duplicate rows are sampled together.
    """
    return mix_sources(docs, round_robin_weights)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, into 4,096-token sequences. A null text yields only the EOS token."""
    return packing_manifest(docs)


STAGES = [
    ("language_id", filter_languages),
    ("exact_dedup", remove_exact_duplicates),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_documents),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet`` and return one row per packed piece."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
