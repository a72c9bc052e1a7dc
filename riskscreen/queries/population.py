"""Public-health queries: prevalence, priority populations, program impact and risk factors."""

from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators import prevalence, risk_factors
from riskscreen.operators.preparation import prepare_features
from riskscreen.plans import review
from riskscreen.sources.registry import Registry
from riskscreen.sources.tables import read_table

ARCHIVE_TABLE = "feature_archive"
RESPONSES_TABLE = "survey_responses"


def _archive_and_departments(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, ARCHIVE_TABLE), read_table(
        spark, data_dir, "departments"
    )


def prevalence_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly prevalence by department, zone and area, with all subtotals."""
    return prevalence.build_prevalence_cube(*_archive_and_departments(spark, data_dir))


def priority_populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three departments with the highest prevalence in each zone and year."""
    return prevalence.rank_priority_populations(
        *_archive_and_departments(spark, data_dir)
    )


def program_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the program's effect on prevalence in each treated department using difference-in-differences."""
    return prevalence.estimate_program_impact(
        *_archive_and_departments(spark, data_dir)
    )


def prevalence_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's prevalence trend across archived and newly prepared years."""
    recent_features = prepare_features(read_table(spark, data_dir, RESPONSES_TABLE))
    return prevalence.compute_prevalence_trend(
        recent_features, read_table(spark, data_dir, ARCHIVE_TABLE)
    )


def weighted_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survey-weighted prevalence, with a standard error that accounts for strata and clusters."""
    return prevalence.compute_weighted_prevalence(
        read_table(spark, data_dir, RESPONSES_TABLE)
    )


def screened_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prevalence with and without the unlabeled respondents classified by the production model."""
    return review.screen_unmeasured(
        read_table(spark, data_dir, RESPONSES_TABLE), Registry(spark, data_dir)
    )


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly odds ratios of high risk for anemia, urban residence, high altitude and pregnancy."""
    return risk_factors.compute_odds_ratios(read_table(spark, data_dir, ARCHIVE_TABLE))


def risk_factor_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk factor's odds ratio, adjusted for the other factors and BMI."""
    return risk_factors.compute_adjusted_odds_ratios(
        read_table(spark, data_dir, ARCHIVE_TABLE)
    ).terms
