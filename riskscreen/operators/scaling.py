"""Feature standardisation using the mean and population standard deviation.

Spark ML's ``StandardScaler`` uses the sample standard deviation and fits one group at a time, so
scalers are fitted with a plain aggregation instead. Constant features get a scale of 1 and standardise to exactly 0.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.functions.classes import class_count
from riskscreen.functions.numeric import flag
from riskscreen.operators.relational import SkewSafeLookup
from riskscreen.schema import CLASSES, FEATURES, TARGET, YEAR

SCALED_FEATURES = tuple(f"z_{name}" for name in FEATURES)

# Detect constant features with min = max, because summation adds floating-point error to their moments.
_MOMENTS_SQL = """named_struct(
    'feature', '{0}',
    'mean', if(min({0}) = max({0}), double(min({0})), avg({0})),
    'variance', if(min({0}) = max({0}), 0d, var_pop({0})))"""


def _moments() -> Column:
    """Return an aggregate expression for an array of (feature, mean, variance) structs in feature order."""
    return F.array(*(F.expr(_MOMENTS_SQL.format(name)) for name in FEATURES))


def scale_from_variance(variance: Column) -> Column:
    """Return the scaling divisor: the standard deviation, or 1 if the variance is zero."""
    return F.when(variance == 0, 1.0).otherwise(F.sqrt(variance))


def compute_feature_moments(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the row count ``n``, ``mean`` and population ``variance`` per group and feature."""
    moments_df = df.groupBy(*by).agg(
        F.count("*").alias("n"), _moments().alias("moments")
    )
    return moments_df.filter(F.col("n") > 0).select(*by, "n", F.inline("moments"))


def fit_scalers(df: DataFrame, by: Sequence[str] = (YEAR,)) -> DataFrame:
    """Fit one scaler per group, returning a row per feature with ``n``, ``mean``, ``std`` and ``scale``."""
    variance = F.col("variance")
    return compute_feature_moments(df, by).select(
        *by,
        "feature",
        "n",
        "mean",
        F.sqrt(variance).alias("std"),
        scale_from_variance(variance).alias("scale"),
    )


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler holding each feature's mean and scale, in feature order."""

    means: Sequence[float]
    scales: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame) -> "Scaler":
        """Fit a scaler on the entire DataFrame."""
        return cls.from_rows(fit_scalers(df, by=()).collect())

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Scaler":
        """Build a scaler from the :func:`fit_scalers` output for a single group."""
        stats = {row["feature"]: row for row in rows}
        if not stats:
            raise InvalidDataError("there are no rows to fit a scaler on")
        return cls(
            [stats[name].mean for name in FEATURES],
            [stats[name].scale for name in FEATURES],
        )

    def transform(self, df: DataFrame) -> DataFrame:
        """Add the nine standardised ``z_`` columns."""
        params = zip(FEATURES, self.means, self.scales, strict=True)
        scaled_exprs = (
            f"({name} - double('{mean}')) / double('{scale}') AS z_{name}"
            for name, mean, scale in params
        )
        return df.selectExpr("*", *scaled_exprs)


def prepare_network_inputs(df: DataFrame, by: str = YEAR) -> DataFrame:
    """Add standardised features, one-hot labels and a balanced class ``weight``, using per-group statistics."""
    stats_df = df.groupBy(by).agg(
        _moments().alias("_moments"),
        F.count("*").alias("_rows"),
        F.array(*map(class_count, CLASSES)).alias("_class_rows"),
    )
    stats_df = stats_df.withColumns(
        {
            "_means": F.col("_moments.mean"),
            "_scales": F.transform("_moments.variance", scale_from_variance),
        }
    )
    return (
        SkewSafeLookup(stats_df.drop("_moments"))
        .join_to(df, [by])
        .select(
            *df.columns,
            *(
                F.expr(f"({name} - _means[{i}]) / _scales[{i}] AS z_{name}")
                for i, name in enumerate(FEATURES)
            ),
            *(flag(F.col(TARGET) == label).alias(f"y{label}") for label in CLASSES),
            (F.col("_rows") / (len(CLASSES) * F.get("_class_rows", TARGET))).alias(
                "weight"
            ),
        )
    )
