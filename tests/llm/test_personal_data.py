"""PII detection tests. All addresses and numbers are synthetic or published test values."""

import hashlib
import random
import re

from riskscreen.llm import queries
from riskscreen.llm.personal_data import find_personal_data
from tests.llm.support import (
    create_df,
    preserves_conflicting_columns,
    get_physical_plan,
    read_sample_rows,
    add_conflicting_columns,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, match, is_valid in matches if is_valid(match[0])
    ]


def collect_spans(spark, texts, **options):
    return [
        row.spans
        for row in sorted(
            find_personal_data(create_df(spark, enumerate(texts)), **options).collect()
        )
    ]


def test_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "@",
        "_",
        ".",
        "-",
        " ",
        "+",
        "+1 (555) 010-0199",
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256",
    ]
    fragments += [
        "0000000000001",
        "7",
        "x",
        "é",
        "😀",
        "\n",
        ")",
        "example",
        "1.2",
        "4111111111111111",
        "%",
    ]
    rng = random.Random(5)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3000)]
    actual = [
        [span[:3] for span in spans if span.kind in REFERENCE_RULES]
        for spans in collect_spans(spark, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {span[0] for spans in actual for span in spans} == REFERENCE_RULES.keys()


def test_candidates_are_validated_by_checksum(spark):
    texts = [
        "pay GB82 WEST 1234 5698 7654 32 now",
        "DE89370400440532013000",
        "DE88370400440532013000",
    ]
    texts += ["4111111111111112"]
    actual = [[span[:3] for span in spans] for spans in collect_spans(spark, texts)]
    assert actual == [[("iban", 4, 31)], [("iban", 0, 22)], [], []]


def test_context_words_adjust_score(spark):
    card_number = "4111111111111111"
    texts = [
        f"My Card: {card_number}",
        card_number,
        f"{card_number} is a dummy",
        f"card {'x' * 50} {card_number}",
        f"discard {card_number}",
    ]
    assert [round(spans[0].score, 2) for spans in collect_spans(spark, texts)] == [
        1.0,
        0.8,
        0.55,
        0.8,
        0.8,
    ]
    assert [len(spans) for spans in collect_spans(spark, texts[:3], min_score=0.6)] == [
        1,
        1,
        0,
    ]
    low_confidence_texts = [
        "SSN 123-45-6789",
        "part 123-45-6789",
        "ssn 000-45-6789",
        "amex 378282246310005",
        "378282246310005",
    ]
    assert [
        [span.kind for span in spans]
        for spans in collect_spans(spark, low_confidence_texts)
    ] == [["ssn"], [], [], ["short_card"], []]


def test_very_long_texts_do_not_hang_or_overflow_the_stack(spark):
    texts = [
        "a" * 10**6 + " a@b.c",
        "1 " * 300_000,
        "9" * 10**6,
        "a@b" + ".c" * 200_000,
        "a@b.c " * 30_000,
    ]
    actual = collect_spans(spark, texts)
    assert [len(spans) for spans in actual] == [1, 0, 0, 1, 30_000]
    assert actual[0][0].start == 10**6 + 1 and actual[4][-1].end == 179_999


def test_handles_edge_case_rows(spark):
    docs = add_conflicting_columns(
        create_df(spark, [(1, None), (2, ""), (None, "a@b.c"), (None, "a@b.c")]),
        "spans",
    )
    rows = find_personal_data(docs).collect()
    assert [len(row.spans) for row in rows] == [
        0,
        0,
        1,
        1,
    ] and preserves_conflicting_columns(rows)
    assert find_personal_data(create_df(spark, [])).isEmpty()


def test_query_matches_reference_without_udfs_or_shuffle(spark, larger_sample_dir):
    report_df = queries.personal_data_report(spark, larger_sample_dir)
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(report_df))
    expected = []
    for doc in read_sample_rows(larger_sample_dir, "documents"):
        spans = find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(report_df.collect()) == sorted(expected)
