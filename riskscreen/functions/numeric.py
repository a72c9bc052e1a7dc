"""Column helpers for null handling, rounding, binning and number parsing."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def total(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right."""
    return reduce(operator.add, terms)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return F.coalesce(condition, F.lit(False))


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return is_true(condition).cast("int")


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. Spark sorts NaN above infinity, so the upper bound also excludes NaN."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values in a double column with null."""
    value = as_column(value)
    return F.when(F.abs(value) < math.inf, value)


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Apply :func:`finite_or_null` to every double column, leaving null as the only missing value."""
    return df.withColumns(
        {name: finite_or_null(name) for name, dtype in df.dtypes if dtype == "double"}
    )


def round_scaled(value: Column | str, decimals: int) -> Column:
    """Round as NumPy and pandas do: scale in double precision, round half to even, then scale back.

    Spark's ``round`` and ``bround`` use the decimal representation and differ from NumPy near ties, which
    would change which prepared rows count as duplicates. Adding 0 normalizes -0.0 to 0.0, which the
    streaming state store would otherwise treat as distinct keys.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale + 0.0


def format_fixed(value: Column | str, decimals: int) -> Column:
    """Format the value with a fixed number of decimal places and no thousands separator."""
    return F.call_function(
        "format_number", as_column(value), F.lit("0." + "0" * decimals)
    )


def within_bins(value: Column | str, edges: Sequence[float]) -> Column:
    """Check whether the value falls in one of the right-closed bins defined by ``edges``."""
    value = as_column(value)
    return (value > edges[0]) & (value <= edges[-1])


def bin_label(
    value: Column | str, edges: Sequence[float], labels: Sequence[int]
) -> Column:
    """Return the label of the value's right-closed bin, or null if the value is missing or out of range."""
    value = as_column(value)
    label_expr = F.when(value <= edges[0], None)
    for upper_edge, label in zip(edges[1:], labels, strict=True):
        label_expr = label_expr.when(value <= upper_edge, label)
    return label_expr


def approx_midpoint_quantiles(value: Column | str, n_bins: int) -> Column:
    """Return an aggregate for the medians of ``n_bins`` equal-frequency bins, with rank error up to a quarter bin."""
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_bins}d' for i in range(n_bins))})"
    )
    return F.percentile_approx(value, probabilities, 4 * n_bins)


def is_decimal(text: Column) -> Column:
    """Check whether the entire string is a decimal number. A cast would also accept ``NaN`` or ``1d``."""
    return text.rlike(rf"\A{DECIMAL_NUMBER}\z")


def parse_decimal(text: Column) -> Column:
    """Parse a string as a double, returning null if it fails :func:`is_decimal` and infinity on overflow."""
    return F.when(is_decimal(text), text.cast("double"))
