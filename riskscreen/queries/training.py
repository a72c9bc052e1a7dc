"""Queries that split and scale the feature archive and fit models on it."""

import time
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.models import boosting, naive_bayes, network, trees
from riskscreen.models.base import RiskModel, TrainingData, prepare_training_data
from riskscreen.models.selection import Trial
from riskscreen.models.storage import load_model, save_model
from riskscreen.operators import scaling, split
from riskscreen.operators.relational import create_local_df
from riskscreen.operators.validation import REQUEST_ID, get_valid_requests
from riskscreen.plans import train
from riskscreen.plans.train import RunTags, TrainingSettings, newest_year
from riskscreen.plans.yearly import RefreshSettings, YearlyJob
from riskscreen.schema import YEAR
from riskscreen.session import MAX_CONCURRENT_JOBS, new_scratch_path
from riskscreen.sources.registry import ManagedRegistry, Registry
from riskscreen.sources.tables import read_table
from riskscreen.sources.yearly_stores import ScalerStore

ARCHIVE_TABLE = "feature_archive"


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign archived rows to a 70/15/15 train/validation/test split, stratified by year and class."""
    return split.stratified_split(read_table(spark, data_dir, ARCHIVE_TABLE))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three splits and report whether the written data is disjoint, complete and correctly sized."""
    return train.write_split(
        read_table(spark, data_dir, ARCHIVE_TABLE), new_scratch_path(spark, "split")
    )


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each year's training set."""
    return split.compute_train_class_weights(read_table(spark, data_dir, ARCHIVE_TABLE))


def scaler_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and return one standard scaler per year."""
    store = ScalerStore(spark, new_scratch_path(spark, "scalers"))
    store.upsert(scaling.fit_scalers(read_table(spark, data_dir, ARCHIVE_TABLE)))
    return store.read()


def scaler_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise valid requests with the latest year's stored scaler."""
    archive_df = read_table(spark, data_dir, ARCHIVE_TABLE)
    store = ScalerStore(spark, new_scratch_path(spark, "scalers"))
    store.upsert(
        scaling.fit_scalers(archive_df.filter(F.col(YEAR) == newest_year(archive_df)))
    )
    year, scaler = store.newest()
    scaled_df = scaler.transform(
        get_valid_requests(read_table(spark, data_dir, "score_requests"))
    )
    return scaled_df.select(
        REQUEST_ID, F.lit(year).alias("scaler_year"), *scaling.SCALED_FEATURES
    )


def network_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add standardised features, a one-hot encoded label and a balanced class weight to each archived row."""
    return scaling.prepare_network_inputs(read_table(spark, data_dir, ARCHIVE_TABLE))


def naive_bayes_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Gaussian naive Bayes on the full archive, save it with its scaler and return its parameters."""
    path = new_scratch_path(spark, "naive-bayes")
    save_model(
        spark,
        naive_bayes.fit_naive_bayes(read_table(spark, data_dir, ARCHIVE_TABLE)),
        path,
    )
    return load_model(spark, path).classifier.parameters(spark)


def naive_bayes_ageing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each year's naive Bayes model on every later year."""
    return naive_bayes.backtest_by_year(read_table(spark, data_dir, ARCHIVE_TABLE))


def _build_trial_table(
    data: TrainingData, stages: Sequence[Sequence[Trial]], leading_columns_ddl: str
) -> DataFrame:
    split_sizes = {"n_train": data.sizes["train"], "n_val": data.sizes["val"]}
    records = [
        {
            "stage": stage,
            "candidate": trial_number,
            **trial.model.params,
            **split_sizes,
            **vars(trial),
        }
        for stage, trials in enumerate(stages, start=1)
        for trial_number, trial in enumerate(trials, start=1)
    ]
    schema = f"{leading_columns_ddl}, n_train bigint, n_val bigint, f1_val double, chosen boolean"
    return create_local_df(data.train.sparkSession, records, schema)


def decision_tree_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for each tree depth, flagging the selected depth."""
    with prepare_training_data(read_table(spark, data_dir, ARCHIVE_TABLE)) as data:
        return _build_trial_table(data, [trees.search_tree(data)], "max_depth int")


def random_forest_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for each forest size, then each depth, flagging the selected trial per stage."""
    with prepare_training_data(read_table(spark, data_dir, ARCHIVE_TABLE)) as data:
        return _build_trial_table(
            data,
            trees.search_forest(data),
            "stage int, candidate int, n_trees int, max_depth int",
        )


def gradient_boosting_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for each learning rate, flagging the selected rate."""
    with prepare_training_data(read_table(spark, data_dir, ARCHIVE_TABLE)) as data:
        return _build_trial_table(
            data,
            [boosting.search_boosting(data)],
            "candidate int, learning_rate double",
        )


def naive_bayes_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation F1 for each variance smoothing value, flagging the selected value."""
    with prepare_training_data(read_table(spark, data_dir, ARCHIVE_TABLE)) as data:
        trials_df = _build_trial_table(
            data,
            [naive_bayes.search_naive_bayes(data)],
            "candidate int, var_smoothing double",
        )
    return trials_df.withColumnRenamed("var_smoothing", "smoothing")


def fit_and_record(
    registry: ManagedRegistry,
    data_dir: str,
    fit_fn: Callable[[TrainingData], RiskModel],
) -> tuple[str, DataFrame]:
    """Fit one model on the archive, save it and record its run. Return the run ID and the test predictions."""
    archive_df = read_table(registry.spark, data_dir, ARCHIVE_TABLE)
    start_time = time.time()
    with prepare_training_data(archive_df) as data:
        model = fit_fn(data)
        predictions_df = train.predict_test_part(model, data)
    tags = RunTags(newest_year(archive_df), f"{data_dir}/{ARCHIVE_TABLE}.parquet")
    return (
        train.record_run(
            registry, model.model_type, model, predictions_df, tags, start_time
        ),
        predictions_df,
    )


def _fit_and_predict_test_set(
    spark: SparkSession, data_dir: str, fit_fn: Callable[[TrainingData], RiskModel]
) -> DataFrame:
    return fit_and_record(
        ManagedRegistry(spark, new_scratch_path(spark, "registry")), data_dir, fit_fn
    )[1]


def decision_tree_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and record a decision tree of depth 3, and return its test predictions."""
    return _fit_and_predict_test_set(
        spark, data_dir, partial(trees.fit_tree, max_depth=3)
    )


def random_forest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and record a random forest of 100 trees of depth 10, and return its test predictions."""
    return _fit_and_predict_test_set(
        spark, data_dir, partial(trees.fit_forest, n_trees=100, max_depth=10)
    )


def forest_out_of_bag_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-bag predictions and accuracy for the training set, recording the accuracy with the forest."""
    archive_df = read_table(spark, data_dir, ARCHIVE_TABLE)
    start_time = time.time()
    with prepare_training_data(archive_df) as data:
        forest = trees.fit_forest(
            data, n_trees=100, max_depth=10, balance_each_sample=True
        )
        oob_predictions_df, accuracy = trees.out_of_bag(forest, data)
        test_predictions_df = train.predict_test_part(forest, data)
    registry = ManagedRegistry(spark, new_scratch_path(spark, "registry"))
    tags = RunTags(newest_year(archive_df), f"{data_dir}/{ARCHIVE_TABLE}.parquet")
    train.record_run(
        registry,
        forest.model_type,
        forest,
        test_predictions_df,
        tags,
        start_time,
        {"oob_accuracy": accuracy},
    )
    return oob_predictions_df.withColumn("oob_accuracy", F.lit(accuracy).cast("double"))


def gradient_boosting_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and record a gradient boosting model with learning rate 0.05, and return its test predictions."""
    return _fit_and_predict_test_set(
        spark, data_dir, partial(boosting.fit_boosting, learning_rate=0.05)
    )


def neural_network_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and record a 128-64-32 neural network, and return its test predictions."""
    return _fit_and_predict_test_set(spark, data_dir, network.fit_network)


def train_all_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate and register all five model types on the same archive split, flagging the best model."""
    archive_df = read_table(spark, data_dir, ARCHIVE_TABLE)
    tags = RunTags(newest_year(archive_df), f"{data_dir}/{ARCHIVE_TABLE}.parquet")
    return train.train_models(
        archive_df, ManagedRegistry(spark, new_scratch_path(spark, "registry")), tags
    )


def yearly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full yearly job for the latest survey year against a copy of the registry."""
    raw_df = read_table(spark, data_dir, "survey_responses")
    job = YearlyJob(spark, new_scratch_path(spark, "yearly"))
    job.registry.import_from(Registry(spark, data_dir))
    return job.refresh(raw_df, newest_year(raw_df))


def yearly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the naive Bayes model history for all years, pausing after the first promotion and then resuming."""
    raw_df = read_table(spark, data_dir, "survey_responses")
    workspace = new_scratch_path(spark, "backfill")
    settings = RefreshSettings(
        TrainingSettings(["NaiveBayes"]),
        "NaiveBayes",
        concurrent_years=MAX_CONCURRENT_JOBS,
    )
    YearlyJob(spark, workspace, settings).backfill(raw_df, max_steps=2)
    return (
        YearlyJob(spark, workspace, settings)
        .backfill(raw_df)
        .drop("best_model", "best_f1", "f1_production")
    )
