"""High-risk prevalence reports by geography and year.

Each report first aggregates rows into per-group counts, so windows and joins run only on aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.classes import class_count
from riskscreen.functions.numeric import is_finite, within_bins
from riskscreen.operators.preparation import (
    WAIST_EDGES,
    department,
    filter_measured,
    risk_class,
)
from riskscreen.operators.relational import get_latest_by_key
from riskscreen.schema import HIGH_RISK, MILD_RISK, RAW_WAIST, TARGET, YEAR

GEO_DIMENSIONS = ("departamento", "zona", "area_urbana")


def _count_risk_classes(df: DataFrame, *by: str) -> DataFrame:
    return df.groupBy(*by).agg(
        F.count("*").alias("n"),
        class_count(MILD_RISK).alias("n_leve"),
        class_count(HIGH_RISK).alias("n_alto"),
    )


def _prevalence() -> Column:
    return (F.col("n_alto") / F.col("n")).alias("prevalence")


def build_prevalence_cube(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Compute yearly prevalence for every grouping set of department, zone and area.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for department, 2 for zone and 1 for area.
    """
    count_cols = ("n", "n_leve", "n_alto")
    subtotals = (
        _count_risk_classes(df, YEAR, *GEO_DIMENSIONS)
        .cube(YEAR, *GEO_DIMENSIONS)
        .agg(
            F.grouping_id().cast("int").alias("level"),
            *(F.sum(name).alias(name) for name in count_cols),
        )
        .filter(F.col("level") < 2 ** len(GEO_DIMENSIONS))
    )
    enriched_df = subtotals.join(departments, "departamento", "left")
    return enriched_df.select(
        YEAR, "level", *GEO_DIMENSIONS, "nombre", *count_cols, _prevalence()
    )


def rank_priority_populations(
    df: DataFrame, departments: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` departments by prevalence per year and zone, among those in ``departments``."""
    rank_window = Window.partitionBy(YEAR, "zona").orderBy(
        F.desc("prevalence"), "departamento"
    )
    return (
        _count_risk_classes(df, YEAR, "zona", "departamento")
        .join(departments, "departamento")
        .select("*", _prevalence())
        .withColumn("priority", F.row_number().over(rank_window))
        .filter(F.col("priority") <= top_n)
        .select(
            YEAR,
            "zona",
            "priority",
            "departamento",
            "nombre",
            "n",
            "n_alto",
            "prevalence",
        )
    )


def compute_prevalence_trend(recent_df: DataFrame, archive_df: DataFrame) -> DataFrame:
    """Compute each department's yearly prevalence trend. ``recent_df`` takes precedence for years in both inputs."""
    year_window = Window.partitionBy(YEAR)
    department_window = Window.partitionBy("departamento").orderBy(YEAR)
    recent_counts = _count_risk_classes(recent_df, "departamento", YEAR).withColumn(
        "is_recent", F.lit(True)
    )
    archive_counts = _count_risk_classes(archive_df, "departamento", YEAR).withColumn(
        "is_recent", F.lit(False)
    )
    previous_prevalence = F.lag("prevalence").over(department_window)
    return (
        recent_counts.unionByName(archive_counts)
        .select(
            "*",
            _prevalence(),
            F.max("is_recent").over(year_window).alias("year_is_recent"),
        )
        .filter(F.col("is_recent") == F.col("year_is_recent"))
        .withColumn(
            "national_prevalence",
            F.sum("n_alto").over(year_window) / F.sum("n").over(year_window),
        )
        .select(
            "departamento",
            YEAR,
            "n",
            "prevalence",
            F.lag(YEAR).over(department_window).alias("previous_year"),
            previous_prevalence.alias("previous_prevalence"),
            (F.col("prevalence") - previous_prevalence).alias("change"),
            "national_prevalence",
        )
    )


def compute_weighted_prevalence(raw_df: DataFrame) -> DataFrame:
    """Compute survey-weighted prevalence and its design-based standard error per year and department.

    The standard error uses Taylor linearisation for a stratified cluster sample. A cluster with case
    weight ``a`` and non-case weight ``b`` has the residual ``(1 - p) * a - p * b``. Its within-stratum
    variance expands into the variances and covariance of ``a`` and ``b``, which can be aggregated
    before ``p`` is known. This avoids a join back to the clusters, where a large stratum would cause skew.
    """
    weight = F.col("sample_weight")
    order_cols = [
        "received_at",
        YEAR,
        "estrato",
        "cluster_id",
        "sample_weight",
        RAW_WAIST,
    ]
    valid_df = (
        filter_measured(raw_df)
        .filter(within_bins(RAW_WAIST, WAIST_EDGES) & is_finite(weight) & (weight > 0))
        .filter(F.isnotnull("estrato") & F.isnotnull("cluster_id"))
        .select("response_id", *order_cols)
    )
    is_high_risk = risk_class() == HIGH_RISK
    clusters = (
        get_latest_by_key(valid_df, ["response_id"], order_cols)
        .groupBy(YEAR, "estrato", "cluster_id")
        .agg(
            F.count("*").alias("n"),
            F.sum(F.when(is_high_risk, weight).otherwise(0.0)).alias("a"),
            F.sum(F.when(is_high_risk, 0.0).otherwise(weight)).alias("b"),
        )
    )
    covariances = {
        "aa": F.var_samp("a"),
        "bb": F.var_samp("b"),
        "ab": F.covar_samp("a", "b"),
    }
    n_clusters = F.count("*")
    strata = clusters.groupBy(YEAR, "estrato").agg(
        *(F.sum(name).alias(name) for name in ("n", "a", "b")),
        *(
            F.when(n_clusters > 1, n_clusters * cov).otherwise(0.0).alias(name)
            for name, cov in covariances.items()
        ),
    )
    totals = strata.groupBy(YEAR, department().alias("departamento")).agg(
        *(F.sum(name).alias(name) for name in ("n", "a", "b", *covariances))
    )
    population = F.col("a") + F.col("b")
    p = F.col("a") / population
    q = F.col("b") / population
    variance = q * q * F.col("aa") - 2 * p * q * F.col("ab") + p * p * F.col("bb")
    return totals.select(
        YEAR,
        "departamento",
        "n",
        population.alias("population"),
        p.alias("prevalence"),
        (F.sqrt(F.greatest(variance, F.lit(0.0))) / population).alias("std_error"),
    )


def compute_screened_prevalence(
    labelled_df: DataFrame, screened_df: DataFrame
) -> DataFrame:
    """Compute prevalence from measured ``clase`` labels, both alone and combined with ``predicted`` labels."""
    group_cols = [YEAR, "departamento"]
    counts = (
        labelled_df.select(*group_cols, TARGET)
        .unionByName(
            screened_df.select(*group_cols, "predicted"), allowMissingColumns=True
        )
        .groupBy(*group_cols)
        .agg(
            F.count(TARGET).alias("n_measured"),
            class_count(HIGH_RISK).alias("n_alto_measured"),
            F.count("predicted").alias("n_screened"),
            F.count_if(F.col("predicted") == HIGH_RISK).alias("n_alto_screened"),
        )
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_alto_measured, n_measured) AS prevalence_measured",
        "(n_alto_measured + n_alto_screened) / (n_measured + n_screened) AS prevalence_all",
    )


def estimate_program_impact(df: DataFrame, departments: DataFrame) -> DataFrame:
    """Estimate the programme effect in each treated department using difference-in-differences.

    Departments without a programme are pooled as the control group. Treated and control counts are
    each collected into a yearly series, which is then split at the programme year.
    """
    series = F.collect_list(F.struct(YEAR, "n", "n_alto"))
    yearly = departments.join(
        _count_risk_classes(df, "departamento", YEAR), "departamento", "left"
    )
    control = (
        yearly.filter(F.isnull("program_year"))
        .groupBy(YEAR)
        .agg(*(F.sum(c).alias(c) for c in ("n", "n_alto")))
    )
    cohorts = (
        yearly.filter(F.isnotnull("program_year"))
        .groupBy("departamento", "nombre", "program_year")
        .agg(series.alias("treated"))
        .withColumn("control", control.agg(series).scalar())
    )

    def sum_period(cohort: str, period: str, column: str) -> Column:
        years = F.filter(
            cohort,
            lambda entry: (entry[YEAR] < F.col("program_year")) == (period == "before"),
        )
        return F.aggregate(
            years[column], F.lit(0).cast("bigint"), lambda acc, n: acc + n
        )

    periods = ("before", "after")
    prevalences = cohorts.select(
        "departamento",
        "nombre",
        "program_year",
        *(
            sum_period("treated", period, "n").alias(f"n_{period}")
            for period in periods
        ),
        *(
            F.try_divide(
                sum_period(cohort, period, "n_alto"), sum_period(cohort, period, "n")
            ).alias(f"{cohort}_{period}")
            for cohort in ("treated", "control")
            for period in periods
        ),
    )
    return prevalences.selectExpr(
        "*",
        "(treated_after - treated_before) - (control_after - control_before) AS effect",
    )
