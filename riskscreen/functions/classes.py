"""Column expressions for the three risk classes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.numeric import as_column, total
from riskscreen.schema import PROBABILITY_COLUMNS, TARGET


def argmax_class(scores: Sequence[Column | str] = PROBABILITY_COLUMNS) -> Column:
    """Return the highest-scoring class, or null if the scores are null. Ties go to the lowest class."""
    no_risk, mild_risk, high_risk = map(as_column, scores)
    return (
        F.when((no_risk >= mild_risk) & (no_risk >= high_risk), 0)
        .when(mild_risk >= high_risk, 1)
        .when(high_risk > mild_risk, 2)
    )


def value_for_class(
    values: Sequence[Column | str | float], clase: Column | str = TARGET
) -> Column:
    """Return the entry of ``values`` for the row's class. Entries are columns or literals."""
    return F.get(F.array(*map(F.lit, values)), as_column(clase))


def class_count(clase: int) -> Column:
    """Return an aggregate that counts the rows of the given class."""
    return F.count_if(F.col(TARGET) == clase)


def class_share(clase: int) -> Column:
    """Return an aggregate for the fraction of labeled rows in the given class, or 0 if no rows are labeled."""
    return F.coalesce(F.try_divide(class_count(clase), F.count(TARGET)), F.lit(0.0))


def with_softmax(df: DataFrame, log_scores: Sequence[Column]) -> DataFrame:
    """Add softmax probabilities ``p0``..``p2``, subtracting the maximum log score to avoid underflow."""
    score_cols = [F.col(name) for name in PROBABILITY_COLUMNS]
    max_score = F.greatest(*score_cols)
    sum_exp = total(score_cols)
    return (
        df.withColumns(dict(zip(PROBABILITY_COLUMNS, log_scores, strict=True)))
        .withColumns(
            {
                name: F.exp(score - max_score)
                for name, score in zip(PROBABILITY_COLUMNS, score_cols)
            }
        )
        .withColumns(
            {
                name: score / sum_exp
                for name, score in zip(PROBABILITY_COLUMNS, score_cols)
            }
        )
    )
