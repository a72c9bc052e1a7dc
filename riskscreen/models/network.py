"""Dense neural network trained with Spark ML's multilayer perceptron."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.classes import value_for_class
from riskscreen.models.base import RiskModel, TrainingData, with_feature_vector
from riskscreen.models.bins import row_chance, row_hash
from riskscreen.operators.scaling import SCALED_FEATURES
from riskscreen.schema import CLASSES, FEATURES, PROBABILITY_COLUMNS, TARGET
from riskscreen.session import persisted

HIDDEN_LAYERS = (128, 64, 32)
MAX_EPOCHS = 100
ROWS_PER_CLASS = 10_000
ROWS_PER_TASK = 4_000
MIN_IMPROVEMENT = 0.005


@dataclass(frozen=True)
class Network:
    """A fitted multilayer perceptron."""

    model: MultilayerPerceptronClassificationModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Network":
        """Load a network written by :meth:`save`."""
        return cls(
            MultilayerPerceptronClassificationModel.read().session(spark).load(path)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the network in Spark ML's format."""
        self.model.write().session(spark).save(path)

    def add_probabilities(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add the class probability columns ``p0``..``p2``."""
        scored_df = self.model.transform(
            with_feature_vector(df, input_cols)
        ).withColumn("_p", vector_to_array("probability"))
        return scored_df.select(
            *df.columns,
            *(F.col("_p")[k].alias(PROBABILITY_COLUMNS[k]) for k in CLASSES),
        )


def balance_classes(
    df: DataFrame,
    class_sizes: Sequence[int],
    seed: int,
    rows_per_class: int = ROWS_PER_CLASS,
) -> DataFrame:
    """Resample each class to roughly the size of the largest class, capped at ``rows_per_class``.

    The perceptron does not support sample weights, so smaller classes are oversampled without dropping any rows.
    A row's hash determines whether it gets an extra copy or, in a class above the cap, is sampled at all.
    """
    target_size = min(max(class_sizes), rows_per_class)
    n_copies = F.floor(
        value_for_class([target_size / size for size in class_sizes])
        + row_chance(seed, "balance")
    ).cast("int")
    return df.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), n_copies))).drop(
        "_copy"
    )


def fit_network(
    data: TrainingData,
    hidden_layers: Sequence[int] = HIDDEN_LAYERS,
    max_epochs: int = MAX_EPOCHS,
    rows_per_class: int = ROWS_PER_CLASS,
) -> RiskModel:
    """Train on a balanced sample of about ``rows_per_class`` standardised rows per class, until the loss converges.

    An epoch is one L-BFGS iteration over the sample. The sample's contents, partitioning and order are
    deterministic given the data and the seed.
    """
    n_partitions = math.ceil(
        len(CLASSES) * min(max(data.class_sizes), rows_per_class) / ROWS_PER_TASK
    )
    sample_df = balance_classes(data.train, data.class_sizes, data.seed, rows_per_class)
    sample_df = sample_df.repartition(
        n_partitions, row_hash(data.seed)
    ).sortWithinPartitions(row_hash(data.seed))
    estimator = MultilayerPerceptronClassifier(
        layers=[len(FEATURES), *hidden_layers, len(CLASSES)],
        labelCol=TARGET,
        predictionCol="",
        rawPredictionCol="",
        maxIter=max_epochs,
        tol=MIN_IMPROVEMENT,
        seed=data.seed,
    )
    with persisted(
        with_feature_vector(data.scaler.transform(sample_df), SCALED_FEATURES).select(
            "features", TARGET
        )
    ) as train_df:
        model = estimator.fit(train_df)
    params = {
        "hidden_layers": "-".join(map(str, hidden_layers)),
        "solver": "l-bfgs",
        "epochs": model.summary().totalIterations,
        "rows_per_class": rows_per_class,
        "seed": data.seed,
    }
    return RiskModel("MLP", params, Network(model), data.scaler)
