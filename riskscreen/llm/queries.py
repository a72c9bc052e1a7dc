"""Queries that run the corpus operators with production settings on a directory of the standard tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.llm.exact_dedup import find_exact_duplicates
from riskscreen.llm.frames import HotKeys, ascii_lower, text_or_empty
from riskscreen.llm.labelled_blocks import build_labelled_pages
from riskscreen.llm.language import fit_language_model, identify_languages
from riskscreen.llm.main_text import extract_main_text, fit_block_tree
from riskscreen.llm.minhash import SimilaritySpec
from riskscreen.llm.mixing import plan_mix
from riskscreen.llm.near_dedup import find_near_duplicates
from riskscreen.llm.packing import pack_best_fit
from riskscreen.llm.personal_data import find_personal_data
from riskscreen.llm.secret_scan import find_secrets
from riskscreen.llm.tokens import tokenize_documents, tokenizer_file
from riskscreen.llm.url_filter import (
    ALLOW,
    BLOCK,
    HOST_AND_PATH,
    UrlRule,
    classify_urls,
)
from riskscreen.llm.vector_search import top_k_inner_products

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality bigint, toxic bigint",
}

QUANTISATION_STEPS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using its schema from ``TABLES``."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def round_robin_weights(source: Column) -> Column:
    """Assign the weights 5, 2 and 1 to sources in round-robin order."""
    return F.get(
        F.lit(list(SOURCE_WEIGHTS)), (source["place"] % len(SOURCE_WEIGHTS)).cast("int")
    )


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Tokenize and pack ``docs``, returning each piece's sequence and offset with a checksum instead of token ids."""
    pieces = tokenize_documents(
        docs,
        tokenizer_file(VOCABULARY_FILE),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
        by_word=True,
    )
    return pack_best_fit(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans serialized as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return detections.select(
        "doc_id", *counts, digest, format_spans(F.col("spans")).alias("spans")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top five other vectors by inner product after quantising to steps of 1/256."""

    def quantise(x: Column) -> Column:
        return F.when(F.abs(x) < float("inf"), F.floor(QUANTISATION_STEPS * x))

    vectors = read_corpus_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn("embedding", F.transform("embedding", quantise))
    neighbours = top_k_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )
    return neighbours.withColumnRenamed("item_id", "vec_id")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 4,096-token sequences using best-fit decreasing, returning one row per piece."""
    return packing_manifest(read_corpus_table(spark, data_dir, "documents"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of email and IP addresses and card, phone, IBAN and social security numbers per document."""
    detections = find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    return _span_report(detections, ("email", "ip", "card", "phone"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of credential assignments, access keys, long hex strings and known token formats per document."""
    return _span_report(
        find_secrets(read_corpus_table(spark, data_dir, "documents")),
        ("assign", "access", "hex"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to the labels of pages with the same URL template.

    The last number in a page's path is the id of its document. The page counts as bad if that document is
    labelled toxic or low quality, and as unlabelled if the document has no labels.
    """
    is_bad = F.bool_or((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("is_bad")
    labels = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id").agg(is_bad)
    url_doc_id = F.regexp_extract(
        F.regexp_extract("url", HOST_AND_PATH, 2), "(?<![0-9])([0-9]++)[^0-9]*+$", 1
    )
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", url_doc_id.alias("shown")
    )
    hot_keys = HotKeys(pages.groupBy("shown").count(), "shown")
    labelled = hot_keys.join(
        pages, labels.selectExpr("string(doc_id) AS shown", "is_bad"), "page_id", "left"
    )
    return classify_urls(labelled, URL_RULES).drop("shown", "url", "is_bad")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case and marking the largest id as kept."""
    docs = read_corpus_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id",
        "text",
        F.sha2(ascii_lower(text_or_empty("text")), 256).alias("text_sha256"),
    )
    return find_exact_duplicates(hashed).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count for a corpus-sized mix with at most three epochs per source."""
    planned = plan_mix(
        read_corpus_table(spark, data_dir, "documents"), round_robin_weights
    )
    return planned.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn(
        "held_out", (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    )
    model = fit_language_model(docs.filter(~F.col("held_out")))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using four-word shingles and a Jaccard threshold of 0.8."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_near_duplicates(docs, spec=SimilaritySpec(shingle_words=4))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing menus, ads, comments and other boilerplate."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages"),
        fit_block_tree(build_labelled_pages(spark)),
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )
