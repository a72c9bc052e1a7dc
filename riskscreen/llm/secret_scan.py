"""Detect passwords, keys and tokens using a trigram index.

Each task indexes its own input one slice at a time, so neither posting lists nor texts are shuffled.
A rule's regex runs only on the texts that satisfy its trigram query; a rule with no required
trigrams runs on every text.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.batches import slice_by_bytes
from riskscreen.llm.frames import text_or_empty
from riskscreen.llm.trigrams import TrigramIndex, build_trigram_query

SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SecretRule:
    """A secret detection rule: a Python regex ``pattern`` whose ``group`` must have at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Generic secret patterns, followed by token formats documented by their providers.
RULES = (
    SecretRule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]+-----)?",
    ),
    SecretRule("bearer", r"\bBearer [A-Za-z0-9._~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
    SecretRule("jwt", r"(?a)(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{20,}"),
)


def find_secrets(
    docs: DataFrame, text_col: str = "text", rules: Sequence[SecretRule] = RULES
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end)`` sorted by start offset, then by the order of ``rules``.

    Each rule independently finds all non-overlapping matches, left to right. A span covers the full match, and
    matches that fail ``min_length`` are dropped. Offsets are zero-based code point indices; ``end`` is exclusive.

    Null and empty texts have no spans. All rows are preserved, including duplicates, but an existing ``spans``
    column is overwritten. Empty input returns an empty DataFrame.
    """
    compiled_rules = [
        (rule, re.compile(rule.pattern), build_trigram_query(rule.pattern))
        for rule in rules
    ]
    trigrams = set().union(*(query.trigrams() for _, _, query in compiled_rules))

    def scan_texts(texts: pa.Array) -> list[list[tuple]]:
        index = TrigramIndex(texts, trigrams)
        strings = texts.to_pylist()
        spans = [[] for _ in strings]
        for rule, regex, query in compiled_rules:
            for candidate in index.search(query).tolist():
                matches = regex.finditer(strings[candidate])
                valid_matches = (
                    match
                    for match in matches
                    if len(match[rule.group] or "") >= rule.min_length
                )
                spans[candidate] += [
                    (rule.kind, *match.span()) for match in valid_matches
                ]
        return [sorted(text_spans, key=lambda span: span[1]) for text_spans in spans]

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    spans
                    for texts in slice_by_bytes(batch)
                    for spans in scan_texts(texts)
                ],
                SPANS,
            )

    return docs.withColumn("spans", secret_spans(text_or_empty(text_col)))
