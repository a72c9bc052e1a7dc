"""Queries for ingesting, preparing and profiling raw survey data."""

from pyspark.sql import DataFrame, SparkSession

from riskscreen.operators import preparation, profiling
from riskscreen.plans.prepare import (
    ResponseStore,
    ingest_uploads,
    prepare_survey,
    prepare_uploads,
)
from riskscreen.schema import RAW_HEIGHT, RAW_IMC, RAW_WAIST, RAW_WEIGHT, YEAR
from riskscreen.session import new_scratch_path
from riskscreen.sources import survey_csv
from riskscreen.sources.sinks import write_table
from riskscreen.sources.tables import read_table
from riskscreen.streaming.replay import ReplayBatches


def survey_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned yearly features, quarantine table and report, and return the features."""
    return prepare_survey(
        read_table(spark, data_dir, "survey_responses"),
        new_scratch_path(spark, "prepared"),
    )


def survey_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the features and class label for each row with a BMI, keeping the response ID for lineage."""
    return preparation.derive_features(
        read_table(spark, data_dir, "survey_responses"), ["response_id", YEAR]
    )


def survey_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a quarantine table of invalid rows and their rule violations for field teams to correct."""
    invalid_df = preparation.find_invalid_rows(
        read_table(spark, data_dir, "survey_responses")
    )
    quarantine_df = invalid_df.select(
        "response_id", YEAR, "estrato", "altitud", RAW_WAIST, "violations"
    )
    return write_table(quarantine_df, new_scratch_path(spark, "quarantine"))


def prepare_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each preparation step and the rows remaining, per year."""
    raw_df = read_table(spark, data_dir, "survey_responses")
    return preparation.compute_row_counts(raw_df, preparation.prepare_features(raw_df))


def survey_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV files with varying column layouts into typed records."""
    return ingest_uploads(
        read_table(spark, data_dir, "survey_uploads"),
        new_scratch_path(spark, "ingested"),
    ).records


def refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unreadable uploads with their rejection reasons so teams can resubmit them."""
    return survey_csv.refused_uploads(read_table(spark, data_dir, "survey_uploads"))


def survey_files_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write processed CSV files from the latest upload for each path and read them back."""
    return prepare_uploads(
        read_table(spark, data_dir, "survey_uploads"),
        new_scratch_path(spark, "processed"),
    )


def survey_corrections_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert responses batch by batch and return the latest body measurements for each response."""
    batches = ReplayBatches(read_table(spark, data_dir, "survey_responses"))
    store = ResponseStore(spark, new_scratch_path(spark, "responses"))
    for batch_index in range(batches.count):
        store.merge(f"delivery-{batch_index}", batches.read(batch_index))
    return store.read().select(
        "response_id", YEAR, "received_at", RAW_IMC, RAW_WEIGHT, RAW_HEIGHT, RAW_WAIST
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the risk class distribution for each archived year."""
    return profiling.compute_class_distribution(
        read_table(spark, data_dir, "feature_archive")
    )


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each raw column, per year."""
    return profiling.profile_missing_values(
        read_table(spark, data_dir, "survey_responses")
    )


def anemia_imputation_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much imputing missing test results as not anemic lowers the anemia rate."""
    return profiling.compare_anemia_imputation(
        read_table(spark, data_dir, "survey_responses")
    )


def measure_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the body measurements per year."""
    return profiling.estimate_measure_quantiles(
        read_table(spark, data_dir, "survey_responses")
    )


def distinct_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of people, households and clusters per department and year."""
    return profiling.estimate_distinct_counts(
        read_table(spark, data_dir, "survey_responses")
    )
