"""Extract a page's main content by classifying its text blocks with a decision tree.

The features are the word counts and link densities of a block and its two neighbours (Kohlschütter et al.,
"Boilerplate Detection using Shallow Text Features", 2010), plus markup hints, since reader comments otherwise
look just like article text. Spark ML fits the tree. Only parsing runs in Python: feature extraction, prediction
and concatenation are column expressions over a page's array of blocks, and require no shuffle.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.batches import slice_by_bytes
from riskscreen.llm.frames import bind_once, text_or_empty
from riskscreen.llm.html_blocks import ARTICLE, FURNITURE, extract_text_blocks
from riskscreen.session import temporary_directory

MAX_DEPTH = 9
SLICE_BYTES = 1 << 19
PROSE_TAGS = (
    "p",
    "h1",
    "h2",
    "h3",
    "h4",
    "h5",
    "h6",
    "blockquote",
    "pre",
    "li",
    "dd",
    "dt",
    "td",
    "th",
    "figcaption",
)


class Split(NamedTuple):
    """A decision tree node. Blocks take the ``low`` branch if ``feature <= threshold``; a True leaf keeps the block."""

    feature: str
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


def _parse_html_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    fields = {
        "text": pa.string(),
        "words": pa.int32(),
        "link_density": pa.float64(),
        "zone": pa.int32(),
    }
    arrow_type = pa.list_(pa.struct(fields | {"tag": pa.string()}))
    for batch in batches:
        for pages in slice_by_bytes(batch, SLICE_BYTES):
            yield pa.array(
                [extract_text_blocks(page) for page in pages.to_pylist()], arrow_type
            )


def _parse_html(html: Column) -> Column:
    return_type = "array<struct<text: string, words: int, link_density: double, zone: int, tag: string>>"
    return F.arrow_udf(_parse_html_batches, return_type)(html)


def _map_block_features(
    blocks: Column, func: Callable[[Column, dict[str, Column]], Column]
) -> Column:
    """Apply ``func(block, features)`` to each block. Missing neighbours at page boundaries count as empty blocks."""

    def build_features(
        has_article: Column, block: Column, index: Column
    ) -> dict[str, Column]:
        features = {
            "is_furniture": block["zone"] == FURNITURE,
            "in_article": block["zone"] == ARTICLE,
            "beside_article": has_article & (block["zone"] != ARTICLE),
            "is_prose": block["tag"].isin(*PROSE_TAGS),
        }
        for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
            for name in ("words", "link_density"):
                features[prefix + name] = F.coalesce(
                    F.get(blocks, index + offset)[name], F.lit(0)
                )
        return {name: feature.cast("double") for name, feature in features.items()}

    def map_blocks(has_article: Column) -> Column:
        return F.transform(
            blocks,
            lambda block, index: func(block, build_features(has_article, block, index)),
        )

    return bind_once(F.array_contains(blocks["zone"], ARTICLE), map_blocks)


def _to_training_example(block: Column, features: dict[str, Column]) -> Column:
    feature_cols = (feature.alias(name) for name, feature in features.items())
    return F.struct(*feature_cols, block["is_main"].cast("double").alias("label"))


def _predict_is_main(tree: Split | bool, features: dict[str, Column]) -> Column:
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, _predict_is_main(tree.low, features)).otherwise(
        _predict_is_main(tree.high, features)
    )


def fit_block_tree(pages: DataFrame, max_depth: int = MAX_DEPTH) -> Split | bool:
    """Fit a decision tree on pages with the schema of :func:`riskscreen.llm.labelled_blocks.build_labelled_pages`."""
    spark = pages.sparkSession
    examples_df = pages.select(
        F.inline(_map_block_features(F.col("blocks"), _to_training_example))
    )
    feature_names = examples_df.columns[:-1]
    training_df = VectorAssembler(
        inputCols=feature_names, outputCol="features"
    ).transform(examples_df)
    model = DecisionTreeClassifier(maxDepth=max_depth, maxBins=64, seed=0).fit(
        training_df
    )
    with temporary_directory(spark, "block-tree") as temp_dir:
        model.write().session(spark).save(f"{temp_dir}/tree")
        nodes = {
            node.id: node
            for node in spark.read.parquet(f"{temp_dir}/tree/data").collect()
        }

    def build_subtree(node_id: int) -> Split | bool:
        node = nodes[node_id]
        if node.leftChild < 0:
            return node.prediction == 1
        feature = feature_names[node.split.featureIndex]
        threshold = node.split.leftCategoriesOrThreshold[0]
        return Split(
            feature,
            threshold,
            build_subtree(node.leftChild),
            build_subtree(node.rightChild),
        )

    return build_subtree(0)


def extract_main_text(
    pages: DataFrame, tree: Split | bool, html_col: str = "html"
) -> DataFrame:
    """Add ``text``: all blocks that ``tree`` classifies as main content, in page order and joined by single spaces.

    Character references are decoded, and whitespace within a block is collapsed. The text is empty if the page
    is null, empty or has no article. All rows, including duplicates, are preserved, and an existing ``text``
    column is overwritten. Empty input produces empty output.
    """

    def get_text_if_main(block: Column, features: dict[str, Column]) -> Column:
        return F.when(_predict_is_main(tree, features), block["text"])

    texts = bind_once(
        _parse_html(text_or_empty(html_col)),
        lambda blocks: _map_block_features(blocks, get_text_if_main),
    )
    return pages.withColumn("text", F.array_join(texts, " "))
