"""Personal data (PII) detection using only built-in Spark expressions.

A regular expression finds candidate spans, a validator such as the Luhn or mod-97 checksum confirms them, and
context words raise or lower each span's score. Detection runs as a single projection, with no shuffle and
no Python worker.

The patterns avoid catastrophic backtracking and deep recursion in Java's regex engine: quantifiers are possessive,
and a match may start only at the beginning of a run of its characters or at the end of the previous match.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.frames import bind_once, text_or_empty

CONTEXT_CHARS = 40
CONTEXT_SCORE_DELTA = 0.25
MIN_SCORE = 0.5

# Words suggesting that a value is example data or a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "version",
    "isbn",
    "serial",
    "tracking",
    "sku",
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _digit_count_between(value: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(_extract_digits(value)).between(min_digits, max_digits)


def passes_luhn(value: Column) -> Column:
    """Check whether the digits in ``value`` pass the Luhn (mod-10) checksum."""
    digits = F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = F.transform(digits, lambda digit, i: digit * (1 + i % 2))
    return (
        F.aggregate(
            weighted,
            F.lit(0),
            lambda total, x: total + F.when(x > 9, x - 9).otherwise(x),
        )
        % 10
        == 0
    )


def passes_mod97(value: Column) -> Column:
    """Check the IBAN mod-97 checksum: the remainder must be 1 after moving the first four characters to the end."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    numbers = F.transform(
        F.regexp_extract_all(rotated, F.lit("[0-9A-Z]"), 0),
        lambda c: F.conv(c, 36, 10).cast("int"),
    )
    return (
        F.aggregate(
            numbers,
            F.lit(0),
            lambda acc, n: (acc * F.when(n > 9, 100).otherwise(10) + n) % 97,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of personal data.

    ``pattern`` is a Java regex that must not match the empty string, and every match must contain ``needs``. A match
    that passes ``confirm`` starts at ``score``; nearby ``context`` words raise it and ``NEGATIVE_CONTEXT_WORDS`` lower it.
    """

    kind: str
    pattern: str
    score: float
    context: Sequence[str]
    confirm: Callable[[Column], Column] = lambda value: F.lit(True)
    needs: str = ""


DIGIT_GROUPS = r"[0-9](?:[ -]?[0-9])++"
CARD_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "tarjeta",
    "carte",
    "karte",
)
PHONE_WORDS = (
    "phone",
    "tel",
    "telephone",
    "mobile",
    "call",
    "fax",
    "teléfono",
    "téléphone",
    "telefon",
)

# A base score of 0.75 or more reaches MIN_SCORE in any context. A base score below MIN_SCORE needs a context word.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.85,
        ("email", "mail", "contact", "correo", "courriel"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.75,
        ("ip", "host", "client"),
        _has_valid_octets,
    ),
    Recognizer(
        "card",
        DIGIT_GROUPS,
        0.8,
        CARD_WORDS,
        lambda v: _digit_count_between(v, 16, 19) & passes_luhn(v),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.75,
        PHONE_WORDS,
        lambda v: _digit_count_between(v, 8, 15),
        "+",
    ),
    Recognizer(
        "iban",
        r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9][A-Z0-9]{0,2}|[A-Z0-9]{1,3})?\b",
        0.9,
        ("iban", "account", "bank", "cuenta", "compte", "konto"),
        lambda v: F.length(F.replace(v, F.lit(" "))).between(15, 34) & passes_mod97(v),
    ),
    Recognizer(
        "short_card",
        DIGIT_GROUPS,
        0.4,
        CARD_WORDS,
        lambda v: _digit_count_between(v, 13, 15) & passes_luhn(v),
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![0-9-]{2})[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        0.4,
        ("ssn", "social security"),
        lambda v: ~v.rlike("^(000|666|9)|-00-|-0000"),
        "-",
    ),
)


def _prefix_sums(numbers: Column) -> Column:
    """Compute an array's prefix sums with a stride-doubling scan, which stays cheap for texts with many matches."""

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    def scan(terms: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(terms)).cast("int")), terms, scan_step
        )

    return bind_once(numbers, scan)


def _score(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = F.concat_ws(
        " ",
        F.substring(before, -CONTEXT_CHARS, CONTEXT_CHARS),
        F.substring(after, 1, CONTEXT_CHARS),
    )

    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?iU)\b(?:{'|'.join(words) or '(?!)'})\b").cast("int")

    adjustment = CONTEXT_SCORE_DELTA * (
        contains_any(recognizer.context) - contains_any(NEGATIVE_CONTEXT_WORDS)
    )
    return F.least(recognizer.score + adjustment, F.lit(1.0))


def _find_spans(text: Column, recognizer: Recognizer, min_score: float) -> Column:
    """Find one recognizer's spans. Spark does not return match offsets, so derive them from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            value = F.get(matches, i)
            score = F.when(
                recognizer.confirm(value),
                _score(recognizer, F.get(gaps, i), F.get(gaps, i + 1)),
            )
            start = end - F.length(value)
            fields = {
                "kind": F.lit(recognizer.kind),
                "start": start,
                "end": end,
                "score": score,
            }
            return F.struct(*(field.alias(name) for name, field in fields.items()))

        ends = _prefix_sums(
            F.transform(
                matches, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)
            )
        )
        return F.filter(
            F.transform(ends, build_span), lambda span: span["score"] >= min_score
        )

    def locate_if_any_valid(matches: Column) -> Column:
        spans = bind_once(
            F.split(text, recognizer.pattern),
            lambda gaps: locate_matches(matches, gaps),
        )
        return F.when(
            F.exists(matches, lambda value: recognizer.confirm(value)), spans
        ).otherwise(F.array())

    candidates = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    return bind_once(
        F.when(text.contains(recognizer.needs), candidates), locate_if_any_valid
    )


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``, an array of ``(kind, start, end, score)`` in the order of ``recognizers``, then by start.

    Each recognizer independently scans the full text for leftmost, non-overlapping matches. A match that fails
    validation or scores below ``min_score`` is dropped, and no shorter match is tried. Offsets are zero-based
    code point positions, and ``end`` is exclusive.

    Null and empty texts have no spans. All rows are preserved, including duplicates, and an existing ``spans``
    column is overwritten. Empty input gives empty output.
    """

    def find_all_spans(text: Column) -> Column:
        return F.concat(
            *(_find_spans(text, recognizer, min_score) for recognizer in recognizers)
        )

    return docs.withColumn("spans", bind_once(text_or_empty(text_col), find_all_spans))
