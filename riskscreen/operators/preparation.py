"""Transform raw questionnaire rows into the feature table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.numeric import (
    bin_label,
    finite_or_null,
    nullify_non_finite,
    flag,
    is_finite,
    is_true,
    round_scaled,
    within_bins,
)
from riskscreen.schema import (
    CLASSES,
    RAW_HEIGHT,
    RAW_IMC,
    RAW_WAIST,
    RAW_WEIGHT,
    TARGET,
    YEAR,
)

# Right-closed altitude bins in metres: lowlands, valleys, highlands.
ALTITUDE_EDGES = (-1, 500, 2500, 9999)
ZONES = (1, 2, 3)
HIGH_ALTITUDE_THRESHOLD = 2500

# Right-closed waist bins in centimetres, one per risk class (WHO cut-offs for women).
WAIST_EDGES = (-1, 80, 88, 999)

# Questionnaire codes.
MIN_ANEMIA_CODE = 2
URBAN = 1
PREGNANT = 1

IMC_DECIMALS = 4
MEASURE_DECIMALS = 1


def department() -> Column:
    """Derive the department code as ``floor(estrato / 100)``, or null if it is outside the int range."""
    return F.floor(finite_or_null(F.col("estrato") / 100)).try_cast("int")


def is_anemic() -> Column:
    """Return whether a raw row's blood test shows anemia, or null if there was no test."""
    return finite_or_null("tip_anemia_m") >= MIN_ANEMIA_CODE


def risk_class() -> Column:
    """Derive the risk class from the waist measurement, or null if it is missing or out of range."""
    return bin_label(RAW_WAIST, WAIST_EDGES, CLASSES)


def filter_measured(raw_df: DataFrame) -> DataFrame:
    """Filter to the study population: rows with a recorded body-mass index."""
    return raw_df.filter(is_finite(RAW_IMC))


def _is_encodable() -> Column:
    in_bins = within_bins("altitud", ALTITUDE_EDGES) & within_bins(
        RAW_WAIST, WAIST_EDGES
    )
    return in_bins & department().isNotNull()


def _is_complete() -> Column:
    return is_finite(RAW_WEIGHT) & is_finite(RAW_HEIGHT)


def derive_features(raw_df: DataFrame, keep: Sequence[str] = (YEAR,)) -> DataFrame:
    """Derive the nine features and the risk class for measured rows, passing through the ``keep`` columns.

    Flags default to 0 when the source value is missing. Other values that cannot be derived are null.
    """
    return filter_measured(raw_df).select(
        *keep,
        round_scaled(RAW_IMC, IMC_DECIMALS).alias("imc"),
        round_scaled(finite_or_null(RAW_WEIGHT), MEASURE_DECIMALS).alias("peso"),
        round_scaled(finite_or_null(RAW_HEIGHT), MEASURE_DECIMALS).alias("talla"),
        flag(is_anemic()).alias("anemia"),
        flag(F.col("area") == URBAN).alias("area_urbana"),
        flag(finite_or_null("altitud") >= HIGH_ALTITUDE_THRESHOLD).alias(
            "altitud_alta"
        ),
        flag(F.col("hs06_0121") == PREGNANT).alias("embarazada"),
        department().alias("departamento"),
        bin_label("altitud", ALTITUDE_EDGES, ZONES).alias("zona"),
        risk_class().alias(TARGET),
    )


def prepare_features(raw_df: DataFrame, by: str = YEAR) -> DataFrame:
    """Build complete feature rows, deduplicated within each ``by`` value. Supports batch and streaming input.

    Rows have no identifier, so respondents with identical rounded values are treated as duplicates.
    """
    return derive_features(
        raw_df.filter(_is_encodable() & _is_complete()), [by]
    ).distinct()


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Return measured rows whose department, zone or class cannot be derived, with all their ``violations``."""

    def check_bin_range(column: str, edges: Sequence[float], prefix: str) -> Column:
        missing = F.when(F.isnull(column), f"{prefix}_missing")
        return missing.when(~within_bins(column, edges), f"{prefix}_range")

    violations = F.array(
        F.when(department().isNull(), "estrato_missing"),
        check_bin_range("altitud", ALTITUDE_EDGES, "altitud"),
        check_bin_range(RAW_WAIST, WAIST_EDGES, "waist"),
    )
    invalid_df = filter_measured(raw_df).filter(~is_true(_is_encodable()))
    return nullify_non_finite(invalid_df).withColumn(
        "violations", F.array_compact(violations)
    )


def _removal_reason() -> Column:
    """Return the label of the first preparation filter a raw row fails, or null if it passes all of them."""
    return (
        F.when(~is_true(is_finite(RAW_IMC)), "outside")
        .when(~is_true(_is_encodable()), "violating")
        .when(~is_true(_is_complete()), "incomplete")
    )


def build_removal_audit(raw_df: DataFrame, by: str = YEAR) -> DataFrame:
    """Count raw rows per ``by`` value and ``removed_as`` reason, keeping invalid records in the ``row`` struct.

    One scan of the raw table feeds both :func:`invalid_rows_from_audit` and :func:`row_counts_from_audit`.
    """
    # Group duplicates only within a partition, so no single task has to explode all of them later.
    tagged = raw_df.select(
        by,
        _removal_reason().alias("removed_as"),
        F.struct("*").alias("row"),
        F.spark_partition_id(),
    )
    pruned = tagged.withColumn(
        "row", F.when(F.col("removed_as") == "violating", F.col("row"))
    )
    return (
        pruned.groupBy(*pruned.columns).count().select(by, "removed_as", "row", "count")
    )


def invalid_rows_from_audit(audit_df: DataFrame) -> DataFrame:
    """Derive the :func:`find_invalid_rows` result from the output of :func:`build_removal_audit`."""
    repeat_by_count = F.explode(F.array_repeat(F.lit(0), F.col("count").cast("int")))
    return find_invalid_rows(
        audit_df.filter("removed_as = 'violating'")
        .select("row", repeat_by_count)
        .select("row.*")
    )


def compute_row_counts(
    raw_df: DataFrame, prepared_df: DataFrame, by: str = YEAR
) -> DataFrame:
    """Reconcile row counts, attributing each raw row to its first removal reason or to ``n_final``."""
    return row_counts_from_audit(
        raw_df.groupBy(by, _removal_reason().alias("removed_as")).count(),
        prepared_df,
        by,
    )


def row_counts_from_audit(
    audit_df: DataFrame, prepared_df: DataFrame, by: str = YEAR
) -> DataFrame:
    """Derive the :func:`compute_row_counts` result from the output of :func:`build_removal_audit`."""

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    reasons = ("outside", "violating", "incomplete")
    removal_counts = audit_df.groupBy(by).agg(
        F.sum("count").alias("n_raw"),
        sum_counts_if(F.isnull("removed_as")).alias("n_kept"),
        *(
            sum_counts_if(F.col("removed_as") == reason).alias(f"n_{reason}")
            for reason in reasons
        ),
    )
    n_final = F.coalesce("count", F.lit(0))
    return removal_counts.join(prepared_df.groupBy(by).count(), by, "left").select(
        by,
        "n_raw",
        *(f"n_{reason}" for reason in reasons),
        (F.col("n_kept") - n_final).alias("n_duplicate"),
        n_final.alias("n_final"),
    )
