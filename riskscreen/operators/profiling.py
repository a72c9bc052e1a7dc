"""Data profiling for raw and prepared survey data. Each profile uses one scan with partial aggregation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.classes import class_count
from riskscreen.functions.numeric import finite_or_null, nullify_non_finite
from riskscreen.functions.reshape import explode_records
from riskscreen.operators.preparation import department, is_anemic, filter_measured
from riskscreen.schema import (
    CLASSES,
    RAW_COLUMNS,
    RAW_HEIGHT,
    RAW_IMC,
    RAW_WAIST,
    RAW_WEIGHT,
    TARGET,
    YEAR,
)

# Class display labels used in data reports.
REPORT_LABELS = ("Sin riesgo (≤80cm)", "Riesgo leve (81-88cm)", "Riesgo alto (>88cm)")

BODY_MEASURES = (RAW_IMC, RAW_WEIGHT, RAW_HEIGHT, RAW_WAIST)
PERCENTILES = (5, 25, 50, 75, 95)
DISTINCT_COUNT_COLUMNS = {
    "people": "response_id",
    "households": "household_id",
    "clusters": "cluster_id",
}


def class_sizes(df: DataFrame, by: str = YEAR) -> DataFrame:
    """Return the row count ``n`` and group total ``n_group`` per group and class, including empty classes."""
    counts = df.groupBy(by).agg(
        F.count("*").alias("n_group"), *(class_count(k).alias(f"n{k}") for k in CLASSES)
    )
    return counts.select(
        by,
        explode_records({TARGET: k, "n": F.col(f"n{k}")} for k in CLASSES),
        "n_group",
    )


def compute_class_distribution(df: DataFrame, by: str = YEAR) -> DataFrame:
    """Compute the risk class distribution per group, as counts and percentages."""
    return class_sizes(df, by).select(
        by,
        TARGET,
        F.get(F.lit(list(REPORT_LABELS)), TARGET).alias("etiqueta"),
        "n",
        (100.0 * F.col("n") / F.col("n_group")).alias("pct"),
    )


def profile_missing_values(
    raw_df: DataFrame, columns: Sequence[str] = RAW_COLUMNS
) -> DataFrame:
    """Count missing values per year and column, across all rows and across measured rows only."""
    in_population = F.isnotnull(RAW_IMC)
    counts = (
        nullify_non_finite(raw_df)
        .groupBy(YEAR)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(RAW_IMC).alias("n_population"),
            *(F.count_if(F.isnull(name)).alias(f"all_{name}") for name in columns),
            *(
                F.count_if(F.isnull(name) & in_population).alias(f"population_{name}")
                for name in columns
            ),
        )
    )
    per_column = explode_records(
        {
            "column_name": name,
            "n_rows": F.col("n_rows"),
            "n_missing": F.col(f"all_{name}"),
            "n_population": F.col("n_population"),
            "n_missing_population": F.col(f"population_{name}"),
        }
        for name in columns
    )
    missing_share = F.try_divide("n_missing_population", "n_population")
    return counts.select(YEAR, per_column).withColumn("missing_share", missing_share)


def compare_anemia_imputation(raw_df: DataFrame) -> DataFrame:
    """Compare anemia rates per year and department with untested women imputed as non-anemic versus excluded."""
    counts = (
        filter_measured(raw_df)
        .groupBy(YEAR, department().alias("departamento"))
        .agg(
            F.count("*").alias("n"),
            F.count(is_anemic()).alias("n_tested"),
            F.count_if(is_anemic()).alias("n_anemia"),
        )
    )
    return counts.withColumns(
        {
            "imputed_share": (F.col("n") - F.col("n_tested")) / F.col("n"),
            "rate_imputed": F.col("n_anemia") / F.col("n"),
            "rate_tested": F.try_divide("n_anemia", "n_tested"),
        }
    )


def estimate_measure_quantiles(
    raw_df: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate body measurement percentiles per year, with a relative rank error of at most ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        filter_measured(raw_df)
        .groupBy(YEAR)
        .agg(
            *(
                F.count(finite_or_null(name)).alias(f"n_{name}")
                for name in BODY_MEASURES
            ),
            *(
                F.percentile_approx(
                    finite_or_null(name), probabilities, accuracy
                ).alias(name)
                for name in BODY_MEASURES
            ),
        )
    )
    per_measure = explode_records(
        {"measure": name, "n": F.col(f"n_{name}"), "values": F.col(name)}
        for name in BODY_MEASURES
    )
    per_percentile = explode_records(
        {"percentile": percentile, "n": F.col("n"), "value": F.col("values")[index]}
        for index, percentile in enumerate(percentiles)
    )
    return (
        quantiles.select(YEAR, per_measure)
        .filter(F.col("n") > 0)
        .select(YEAR, "measure", per_percentile)
    )


def estimate_distinct_counts(raw_df: DataFrame, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct people, households and clusters per year and department, with yearly totals.

    The default HyperLogLog size has a standard error of 0.8%. Yearly totals are computed by merging
    the department sketches, which avoids a second scan.
    """
    sketches = raw_df.groupBy(YEAR, department().alias("code")).agg(
        F.count("*").alias("n_rows"),
        *(
            F.hll_sketch_agg(column, log2_registers).alias(name)
            for name, column in DISTINCT_COUNT_COLUMNS.items()
        ),
    )
    return (
        sketches.withColumn("is_total", F.explode(F.lit([False, True])))
        .groupBy(
            YEAR,
            "is_total",
            F.when(~F.col("is_total"), F.col("code")).alias("departamento"),
        )
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in DISTINCT_COUNT_COLUMNS
            ),
        )
    )
