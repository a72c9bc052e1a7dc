"""Validation rules for single scoring requests and batch calls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.numeric import is_true, round_scaled
from riskscreen.operators.preparation import IMC_DECIMALS
from riskscreen.schema import FEATURES, CONTINUOUS_FEATURES

REQUEST_ID = "request_id"

# Inclusive bounds of each feature.
FEATURE_BOUNDS = {
    "imc": (10, 80),
    "peso": (25, 200),
    "talla": (100, 200),
    "anemia": (0, 1),
    "area_urbana": (0, 1),
    "altitud_alta": (0, 1),
    "embarazada": (0, 1),
    "departamento": (1, 9),
    "zona": (1, 3),
}
RULES = ("missing", "range", "fraction")
MAX_CALL_RECORDS = 1000
ACCEPTED = "accepted"


def _is_valid_sql(feature: str, value: str) -> str:
    low, high = FEATURE_BOUNDS[feature]
    in_range = f"{value} >= {low} AND {value} <= {high}"
    return (
        in_range
        if feature in CONTINUOUS_FEATURES
        else f"{in_range} AND {value} = rint({value})"
    )


def _violated_rule_sql(feature: str) -> str:
    """Return SQL that evaluates to the first of :data:`RULES` a feature violates, or null if it is valid."""
    low, high = FEATURE_BOUNDS[feature]
    return f"""CASE
        WHEN {_is_valid_sql(feature, feature)} THEN NULL
        WHEN {feature} IS NULL OR isnan({feature}) THEN 'missing'
        WHEN {feature} < {low} OR {feature} > {high} THEN 'range'
        ELSE 'fraction' END"""


def _all_valid_sql(features: Sequence[str] = FEATURES, prefix: str = "") -> str:
    return " AND ".join(
        _is_valid_sql(feature, prefix + feature) for feature in features
    )


def violation_text() -> Column:
    """Return comma-separated ``field:rule`` violations in feature order, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.expr(f"'{name}:' || {_violated_rule_sql(name)}") for name in FEATURES)
    )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate by request id. Rows with the same id are assumed to be identical."""
    return requests_df.dropDuplicates([REQUEST_ID])


def filter_valid_rows(requests_df: DataFrame) -> DataFrame:
    """Return the valid rows, with BMI rounded to match the training data."""
    return requests_df.filter(_all_valid_sql()).withColumn(
        "imc", round_scaled("imc", IMC_DECIMALS)
    )


def _filter_invalid_rows(requests_df: DataFrame) -> DataFrame:
    return requests_df.filter(~is_true(F.expr(_all_valid_sql())))


def _with_violations(invalid_df: DataFrame) -> DataFrame:
    return invalid_df.withColumn("violations", F.split(violation_text(), ","))


def get_rejected_rows(requests_df: DataFrame) -> DataFrame:
    """Return the invalid rows as received, with a ``violations`` column added."""
    return _with_violations(_filter_invalid_rows(requests_df))


def get_valid_requests(requests_df: DataFrame) -> DataFrame:
    """Return deduplicated valid requests, ready for scoring."""
    return deduplicate_requests(filter_valid_rows(requests_df))


def get_invalid_requests(requests_df: DataFrame) -> DataFrame:
    """Return deduplicated invalid requests with their ``violations``. Only the invalid rows are shuffled."""
    return _with_violations(deduplicate_requests(_filter_invalid_rows(requests_df)))


def count_violations_by_site(requests_df: DataFrame) -> DataFrame:
    """Count violations per site, field and rule, alongside each site's request and rejection totals."""
    site_window = Window.partitionBy("site_id")
    violations = F.col("text")
    return (
        requests_df.select(REQUEST_ID, "site_id", violation_text().alias("text"))
        .distinct()
        .groupBy("site_id", violations)
        .count()
        .withColumn("n_site_requests", F.sum("count").over(site_window))
        .withColumn(
            "n_site_rejected",
            F.sum(F.when(violations != "", F.col("count"))).over(site_window),
        )
        .filter(violations != "")
        .select("*", F.explode(F.str_to_map(violations)).alias("field", "rule"))
        .groupBy("site_id", "field", "rule")
        .agg(
            F.sum("count").alias("n_violations"),
            *(F.max(c).alias(c) for c in ("n_site_requests", "n_site_rejected")),
        )
        .withColumn("share", F.col("n_violations") / F.col("n_site_requests"))
    )


def find_inconsistent_imc(requests_df: DataFrame, tolerance: float = 0.10) -> DataFrame:
    """Find requests with in-range measurements whose BMI is inconsistent with their weight and height."""
    height_m = F.col("talla") / 100
    return deduplicate_requests(
        requests_df.filter(_all_valid_sql(CONTINUOUS_FEATURES))
        .select(
            REQUEST_ID,
            "site_id",
            "imc",
            F.try_divide("peso", height_m * height_m).alias("implied_imc"),
        )
        .withColumn(
            "relative_gap",
            F.try_divide(F.col("imc") - F.col("implied_imc"), "implied_imc"),
        )
        .filter(F.abs("relative_gap") > tolerance)
    )


def with_call_status(
    calls_df: DataFrame, max_records: int = MAX_CALL_RECORDS
) -> DataFrame:
    """Validate each batch call's parsed ``records``. The whole call is rejected if any record is invalid.

    Adds ``status``, ``n_records``, ``n_invalid`` and the 0-based index ``first_invalid``.
    """
    status = (
        F.when(F.isnull("records"), "malformed")
        .when(F.col("n_records") == 0, "empty")
        .when(F.col("n_records") > max_records, "too_many")
        .when(F.col("n_invalid") > 0, "invalid_record")
        .otherwise(ACCEPTED)
    )
    invalid_indices = F.expr(
        f"transform(records, (record, place) -> if({_all_valid_sql(prefix='record.')}, NULL, place))"
    )
    return (
        calls_df.withColumn("invalid_at", F.array_compact(invalid_indices))
        .withColumns(
            {
                "n_records": F.array_size("records"),
                "n_invalid": F.array_size("invalid_at"),
                "first_invalid": F.array_min("invalid_at"),
            }
        )
        .withColumn("status", status)
        .drop("invalid_at")
    )


def explode_accepted_records(validated_calls_df: DataFrame) -> DataFrame:
    """Explode accepted calls into one row per record, with its index (``indice``), batch size (``total``) and features."""
    records_df = validated_calls_df.filter(F.col("status") == ACCEPTED).select(
        "batch_id",
        F.posexplode("records").alias("indice", "record"),
        F.col("n_records").alias("total"),
    )
    features_df = records_df.select("batch_id", "indice", "total", "record.*")
    return features_df.withColumn("imc", round_scaled("imc", IMC_DECIMALS))
