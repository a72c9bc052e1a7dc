"""Classify URLs using explicit rules and a tree of path templates learned from labelled URLs.

Each host has a tree with one level per path segment. Numbers and identifiers are first replaced with wildcards.
Then, level by level, a branch is kept only if it is frequent and its labels differ significantly from those of
its siblings; all other branches and their subtrees are merged into the ``*`` branch.
A template's share of bad labels is smoothed towards its parent's and determines the verdict.

Every step is an aggregation or a salted join, so no host's data has to fit in a single task.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.frames import (
    HotKeys,
    Materializer,
    ascii_lower,
    quoted_col,
    scratch_tables,
    text_or_empty,
    with_group_aggregates,
    row_struct,
)
from riskscreen.session import materialize

ALLOW, BLOCK = "allow", "block"
RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "bad_share")

HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
IDENTIFIER = r"(?i)(?<![a-z0-9])(?:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|(?![0-9]++\b)[0-9a-f]{16,}+)(?![a-z0-9])"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSpec:
    """Parameters for building and scoring the template trees.

    A segment with fewer than ``min_urls`` URLs becomes a wildcard. A branch differs from its siblings if its
    two-proportion z-score is at least ``min_z`` in magnitude. ``smoothing`` is the parent's pseudo-count, and a
    template is blocked above ``max_bad_share``. Level ``depth`` treats the rest of the path as one segment.
    """

    depth: int = 6
    min_urls: int = 5
    min_z: float = 2.58
    smoothing: float = 10.0
    max_bad_share: float = 0.5


def _normalize_path_segments(path: Column, depth: int) -> Column:
    """Split a path into segments, keeping leading slashes and replacing numbers and identifiers with wildcards."""
    escaped = F.replace(path, F.lit("*"), F.lit("%2A"))
    normalized = F.regexp_replace(
        F.regexp_replace(escaped, IDENTIFIER, "{id}"), "[0-9]+", "{n}"
    )
    return F.split(normalized, "(?=/)", depth)


def _label_totals(prefix: str) -> list[Column]:
    return [
        F.sum(name).alias(f"{prefix}_{name}") for name in ("urls", "labelled", "bad")
    ]


def _smooth_bad_share(paths: DataFrame, spec: TemplateSpec) -> DataFrame:
    """Add template totals to each path and update ``bad_share``, using the parent's value as the prior."""
    with_totals = with_group_aggregates(
        paths, ["host", "template"], "segments", *_label_totals("node")
    )
    smoothed = (F.col("node_bad") + spec.smoothing * F.col("bad_share")) / (
        F.col("node_labelled") + spec.smoothing
    )
    # A template with all of its parent's labels adds no evidence, so skip it to avoid double counting.
    is_strict_subset = F.col("node_labelled") != F.col("parent_labelled")
    updated = with_totals.withColumn(
        "bad_share", F.when(is_strict_subset, smoothed).otherwise(F.col("bad_share"))
    )
    return updated.drop("parent_labelled")


def _extend_templates(paths: DataFrame, level: int, spec: TemplateSpec) -> DataFrame:
    """Append each path's next segment to its template, or ``*`` if it is rare or statistically similar to its siblings."""
    paths = paths.withColumn("segment", F.coalesce(F.get("segments", level), F.lit("")))
    with_totals = with_group_aggregates(
        paths, ["host", "template", "segment"], "segments", *_label_totals("own")
    )
    n_branch = F.col("own_labelled")
    n_rest = F.col("node_labelled") - F.col("own_labelled")
    share_diff = F.try_divide("own_bad", n_branch) - F.try_divide(
        F.col("node_bad") - F.col("own_bad"), n_rest
    )
    pooled = F.try_divide("node_bad", "node_labelled")
    variance = (
        pooled
        * (1 - pooled)
        * F.try_divide(n_branch + n_rest, n_branch.cast("double") * n_rest)
    )
    is_significant = (F.col("own_urls") >= spec.min_urls) & (
        F.try_divide(share_diff * share_diff, variance) >= spec.min_z**2
    )
    branch = F.when(
        is_significant | (F.col("segment") == ""), F.col("segment")
    ).otherwise("/*")
    return with_totals.select(
        *("host", "segments", "urls", "labelled", "bad", "bad_share"),
        F.concat("template", branch).alias("template"),
        F.col("node_labelled").alias("parent_labelled"),
    )


def _learn_templates(
    paths: DataFrame, spec: TemplateSpec, materializer: Materializer
) -> DataFrame:
    """Compute ``template`` and ``bad_share`` for each ``(host, segments)`` pair from its URL and label counts."""
    base_rate, depth = paths.agg(
        F.try_divide(F.sum("bad"), F.sum("labelled")), F.max(F.size("segments"))
    ).first()
    root_columns = {
        "template": F.lit(""),
        "bad_share": F.lit(base_rate or 0.0),
        "parent_labelled": F.lit(0),
    }
    paths = _smooth_bad_share(paths.withColumns(root_columns), spec)
    for level in range(depth or 0):
        paths = _smooth_bad_share(
            materializer(_extend_templates(materializer(paths), level, spec)), spec
        )
    return paths.select("host", "segments", "template", "bad_share")


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``(rule, verdict)`` for the longest matching rule, breaking ties by rule order."""
    matches = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    label_col: str = "is_bad",
    spec: TemplateSpec = TemplateSpec(),
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``bad_share`` to every page.

    ``label_col`` is true for bad pages, false for good ones and null for unlabelled ones. The longest matching
    rule sets the verdict; if none matches, ``rule`` is null and the template is used. A share of exactly
    ``max_bad_share`` is allowed. With no labels, every URL is allowed unless a rule blocks it.

    The host follows the first ``://`` and has A-Z lowercased. If the URL is null or has no ``://``, host and
    path are empty. Duplicate rows are counted and preserved. Existing columns with the output names are
    overwritten, and empty input returns an empty DataFrame.
    """
    url = text_or_empty(url_col)
    urls = pages.select(
        row_struct(pages, *RESULT_COLUMNS),
        quoted_col(label_col).cast("boolean").alias("is_bad"),
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
    ).withColumns(
        {
            "segments": _normalize_path_segments(F.col("path"), spec.depth),
            "ruled": _longest_matching_rule(rules),
        }
    )
    counts = [
        F.count("*").alias("urls"),
        F.count("is_bad").alias("labelled"),
        F.count_if("is_bad").alias("bad"),
    ]
    with scratch_tables(pages.sparkSession, "url-trees") as materializer:
        paths = materializer(urls.groupBy("host", "segments").agg(*counts))
        hot_keys = HotKeys(paths.withColumnRenamed("urls", "count"), "host", "segments")
        templates = materialize(
            _learn_templates(paths, spec, materializer), "url-templates"
        )

    template_verdict = F.when(F.col("bad_share") > spec.max_bad_share, BLOCK).otherwise(
        ALLOW
    )
    # Include the partition id in the salt so that duplicates of a single URL are also spread across tasks.
    salted = urls.withColumn("salt", F.hash("path", F.spark_partition_id()))
    classified = hot_keys.join(salted, templates, "salt", "left")
    classified = classified.withColumns(
        {
            "rule": F.col("ruled.rule"),
            "verdict": F.coalesce("ruled.verdict", template_verdict),
        }
    )
    return classified.select("row.*", *RESULT_COLUMNS)
