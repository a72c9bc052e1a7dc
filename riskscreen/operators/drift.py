"""Population drift detection against a baseline.

Two tests raise alerts: the mean body-mass index changing by more than a relative threshold, and the
high-risk share changing by more than an absolute threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass, fields
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscreen.functions.classes import class_share
from riskscreen.functions.numeric import (
    finite_or_null,
    nullify_non_finite,
    flag,
    format_fixed,
    is_true,
    round_scaled,
)
from riskscreen.operators.relational import (
    SkewSafeLookup,
    collect_small,
    create_local_df,
    estimate_bucket_boundaries,
    exclusive_running_sum,
    with_bucket,
)
from riskscreen.schema import CLASSES, FEATURES, HIGH_RISK, TARGET, YEAR, ddl

STATISTICS = ("imc_mean", "imc_std", "peso_mean", "talla_mean")
SHARES = tuple(f"prop_clase{k}" for k in CLASSES)
REPORT_DECIMALS = 4
PERCENT_DECIMALS = 2

# Alert message templates for the monitoring report.
IMC_ALERT = "ALERTA: IMC media cambió %s%%"
CLASS_ALERT = "ALERTA: Clase 2 cambió %s puntos"
NO_ALERT = "OK"


@dataclass(frozen=True)
class Baseline:
    """Statistics of a model's training population. The defaults come from the first production model."""

    imc_mean: float = 25.64
    imc_std: float | None = 6.48
    peso_mean: float = 62.8
    proporcion_clase0: float = 0.482
    proporcion_clase1: float = 0.187
    proporcion_clase2: float = 0.332


BASELINE_COLUMNS = tuple(field.name for field in fields(Baseline))


@dataclass(frozen=True)
class DriftThresholds:
    """Thresholds above which an alert fires: relative change in mean imc and absolute change in high-risk share."""

    imc: float = 0.10
    high_risk_share: float = 0.15


def compute_population_statistics(
    df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Compute each group's row count, summary statistics over finite values, and class shares."""
    return df.groupBy(*group_cols).agg(
        F.count("*").alias("n_registros"),
        F.avg(finite_or_null("imc")).alias("imc_mean"),
        F.stddev_samp(finite_or_null("imc")).alias("imc_std"),
        F.avg(finite_or_null("peso")).alias("peso_mean"),
        F.avg(finite_or_null("talla")).alias("talla_mean"),
        *(class_share(k).alias(SHARES[k]) for k in CLASSES),
    )


def baselines(stats_df: DataFrame) -> DataFrame:
    """Rename and round yearly population statistics to match the stored baseline format."""
    renamed_df = stats_df.withColumnsRenamed(
        {SHARES[k]: f"proporcion_clase{k}" for k in CLASSES}
    )
    return renamed_df.select(
        YEAR,
        *(round_scaled(name, REPORT_DECIMALS).alias(name) for name in BASELINE_COLUMNS),
    )


def relative_change(actual: Column, baseline: Column) -> Column:
    """Return ``|actual - baseline| / baseline``, or null if the baseline is 0."""
    return F.try_divide(F.abs(actual - baseline), baseline)


def with_baseline(stats_df: DataFrame, baseline: Baseline) -> DataFrame:
    """Add a fixed baseline to every row as ``imc_baseline`` and ``prop_baseline``."""
    return stats_df.withColumns(
        {
            "imc_baseline": F.lit(baseline.imc_mean),
            "prop_baseline": F.lit(baseline.proporcion_clase2),
        }
    )


def with_previous_baseline(
    stats_df: DataFrame, baselines_df: DataFrame, default: Baseline = Baseline()
) -> DataFrame:
    """Add the latest stored baseline from an earlier year to each row, falling back to ``default``."""
    yearly_baselines = baselines_df.agg(
        F.collect_list(F.struct(YEAR, "imc_mean", "proporcion_clase2"))
    ).scalar()
    return (
        stats_df.withColumn("stored", yearly_baselines)
        .withColumn(
            "stored",
            F.array_max(
                F.filter("stored", lambda baseline: baseline[YEAR] < F.col(YEAR))
            ),
        )
        .withColumns(
            {
                "baseline_year": F.col("stored")[YEAR],
                "imc_baseline": F.coalesce("stored.imc_mean", F.lit(default.imc_mean)),
                "prop_baseline": F.coalesce(
                    "stored.proporcion_clase2", F.lit(default.proporcion_clase2)
                ),
            }
        )
        .drop("stored")
    )


def with_drift_alerts(
    stats_df: DataFrame, thresholds: DriftThresholds = DriftThresholds()
) -> DataFrame:
    """Run both drift tests on statistics that already include the baseline columns."""
    imc_change = relative_change(F.col("imc_mean"), F.col("imc_baseline"))
    share_change = F.abs(F.col(SHARES[HIGH_RISK]) - F.col("prop_baseline"))
    imc_alert = is_true(imc_change > thresholds.imc)
    share_alert = is_true(share_change > thresholds.high_risk_share)

    def format_alert(alert: Column, template: str, change: Column) -> Column:
        return F.when(alert, F.format_string(template, change)).otherwise(NO_ALERT)

    return stats_df.withColumns(
        {
            "cambio_pct": 100 * imc_change,
            "alerta_imc": imc_alert,
            "mensaje_imc": format_alert(
                imc_alert, IMC_ALERT, format_fixed(100 * imc_change, 1)
            ),
            "cambio_absoluto": share_change,
            "alerta_clases": share_alert,
            "mensaje_clases": format_alert(
                share_alert, CLASS_ALERT, format_fixed(share_change, 3)
            ),
            "n_alertas": flag(imc_alert) + flag(share_alert),
            "hay_alertas": imc_alert | share_alert,
        }
    )


def round_drift_results(results_df: DataFrame) -> DataFrame:
    """Round drift results to the precision used in published reports."""
    metric_cols = (
        *STATISTICS,
        *SHARES,
        "cambio_absoluto",
        "imc_baseline",
        "prop_baseline",
    )
    decimals_by_col = {
        **dict.fromkeys(metric_cols, REPORT_DECIMALS),
        "cambio_pct": PERCENT_DECIMALS,
    }
    return results_df.withColumns(
        {
            name: round_scaled(name, decimals)
            for name, decimals in decimals_by_col.items()
        }
    )


def class_share_map(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``distribucion`` per group, mapping each observed class (including unknown ones) to its rounded share."""
    share = round_scaled(
        F.col("count") / F.sum("count").over(Window.partitionBy(*group_cols)),
        REPORT_DECIMALS,
    )
    return (
        df.groupBy(*group_cols, TARGET)
        .agg(F.count(TARGET).alias("count"))
        .filter(F.col("count") > 0)
        .withColumn("entry", F.struct(TARGET, share))
        .groupBy(*group_cols)
        .agg(
            F.map_from_entries(F.sort_array(F.collect_list("entry"))).alias(
                "distribucion"
            )
        )
    )


def build_report_documents(
    results_df: DataFrame, group_cols: Sequence[str], thresholds: DriftThresholds
) -> DataFrame:
    """Convert drift results, which must include ``distribucion``, to the nested schema of the JSON report."""

    def build_section(name: str, **entries: Column | str | float) -> Column:
        return F.struct(
            *(F.lit(value).alias(key) for key, value in entries.items())
        ).alias(name)

    return nullify_non_finite(round_drift_results(results_df)).select(
        *group_cols,
        F.current_timestamp().alias("timestamp"),
        "n_registros",
        build_section(
            "drift_imc",
            variable="imc",
            mean_baseline=F.col("imc_baseline"),
            mean_actual=F.col("imc_mean"),
            cambio_pct=F.col("cambio_pct"),
            umbral_pct=100 * thresholds.imc,
            alerta=F.col("alerta_imc"),
            mensaje=F.col("mensaje_imc"),
        ),
        build_section(
            "drift_clases",
            variable=TARGET,
            prop_clase2_baseline=F.col("prop_baseline"),
            prop_clase2_actual=F.col(SHARES[HIGH_RISK]),
            cambio_absoluto=F.col("cambio_absoluto"),
            umbral=thresholds.high_risk_share,
            alerta=F.col("alerta_clases"),
            distribucion_actual=F.col("distribucion"),
            mensaje=F.col("mensaje_clases"),
        ),
        F.struct(*STATISTICS).alias("estadisticas"),
        "hay_alertas",
        "n_alertas",
    )


def compute_feature_drift(
    requests_df: DataFrame, train_df: DataFrame, threshold: float = DriftThresholds.imc
) -> DataFrame:
    """Test each of the nine features in ``requests_df`` for mean drift against ``train_df``."""

    def compute_means(df: DataFrame, value_col: str) -> DataFrame:
        wide_df = df.agg(
            F.count("*").alias("n"),
            *(F.avg(feature).alias(feature) for feature in FEATURES),
        )
        return wide_df.unpivot("n", list(FEATURES), "feature", value_col)

    change = F.abs(relative_change(F.col("mean_actual"), F.col("mean_baseline")))
    return (
        compute_means(requests_df, "mean_actual")
        .join(compute_means(train_df, "mean_baseline").drop("n"), "feature")
        .select(
            "feature",
            F.col("n").alias("n_requests"),
            "mean_baseline",
            "mean_actual",
            (100 * change).alias("cambio_pct"),
            is_true(change > threshold).alias("alerta"),
        )
    )


def compute_ks_distance(df: DataFrame, column: str = "imc") -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of ``column`` between each year and the previous one.

    The running difference between the two empirical CDFs is computed within each quantile bucket and
    reduced to its maximum and minimum, which are then offset by the cumulative difference of earlier buckets.
    """
    pair_cols = [YEAR, "previous_year", "n", "n_previous"]
    records = [
        dict(zip(pair_cols, (year, previous_year, n, n_previous)), side=side)
        for (previous_year, n_previous), (year, n) in pairwise(
            sorted(collect_small(df.groupBy(YEAR).count()))
        )
        for side in (year, previous_year)
    ]
    year_pairs_df = create_local_df(
        df.sparkSession,
        records,
        f"side int, {ddl(pair_cols[:2], 'int')}, {ddl(pair_cols[2:], 'bigint')}",
    )
    is_current = F.col("side") == F.col(YEAR)
    value_counts_df = (
        SkewSafeLookup(year_pairs_df)
        .join_to(df.select(F.col(YEAR).alias("side"), column), ["side"])
        .groupBy(*pair_cols, column)
        .agg(F.count_if(is_current).alias("up"), F.count_if(~is_current).alias("down"))
    )

    def exclusive_cdf_diff(partition_cols: Sequence[str], order_col: str) -> Column:
        current = exclusive_running_sum("up", partition_cols, order_col)
        previous = exclusive_running_sum("down", partition_cols, order_col)
        return current / F.col("n") - previous / F.col("n_previous")

    buckets_df = (
        with_bucket(value_counts_df, column, estimate_bucket_boundaries(df, [column]))
        .withColumn("gap", exclusive_cdf_diff([*pair_cols, "bucket"], column))
        .groupBy(*pair_cols, "bucket")
        .agg(
            F.sum("up").alias("up"),
            F.sum("down").alias("down"),
            F.max("gap").alias("highest"),
            F.min("gap").alias("lowest"),
        )
        .withColumn("offset", exclusive_cdf_diff(pair_cols, "bucket"))
    )
    abs_extrema = (
        F.abs(F.col("offset") + F.col(name)) for name in ("highest", "lowest")
    )
    return buckets_df.groupBy(*pair_cols).agg(
        F.max(F.greatest(*abs_extrema)).alias("distance")
    )
