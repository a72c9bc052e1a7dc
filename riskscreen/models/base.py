"""Training data and fitted model abstractions shared by all model types."""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property
from threading import Lock
from typing import Protocol

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.errors import InvalidDataError
from riskscreen.functions.classes import argmax_class
from riskscreen.models.bins import MAX_BINS, BinnedRows
from riskscreen.models.tree_table import TreeTable
from riskscreen.operators.relational import ensure_min_partitions
from riskscreen.operators.scaling import SCALED_FEATURES, Scaler
from riskscreen.operators.split import SPLIT_NAMES, SplitSpec, stratified_split
from riskscreen.schema import CLASSES, FEATURES, TARGET, YEAR
from riskscreen.session import temporary_directory


class Classifier(Protocol):
    """Interface for a fitted classifier."""

    def add_probabilities(
        self, rows: DataFrame, input_cols: Sequence[str]
    ) -> DataFrame:
        """Add class probabilities ``p0``..``p2``, reading the nine features from ``input_cols``."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""


@dataclass(frozen=True)
class RiskModel:
    """A classifier bundled with the scaler used to train it, so that the two stay in sync."""

    model_type: str
    params: Mapping[str, object]
    classifier: Classifier
    scaler: Scaler | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``p0``..``p2`` and ``predicted`` to rows that have the nine unscaled features."""
        if self.scaler is None:
            scored = self.classifier.add_probabilities(rows, FEATURES)
        else:
            scaled = self.scaler.transform(rows)
            scored = self.classifier.add_probabilities(scaled, SCALED_FEATURES).drop(
                *SCALED_FEATURES
            )
        return scored.withColumn("predicted", argmax_class())

    def release(self) -> None:
        """Release the data :meth:`predict` sent to the executors. Call only after its results have been computed."""
        if isinstance(self.classifier, TreeTable):
            self.classifier.release()


@dataclass(frozen=True)
class TrainingData:
    """Training, validation and test sets, with preprocessing fitted on the training set only."""

    train: DataFrame
    val: DataFrame
    test: DataFrame
    sizes: dict[str, int]
    class_sizes: Sequence[int]
    seed: int
    max_bins: int = MAX_BINS
    _binning: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler fitted on the training set."""
        return Scaler.fit(self.train)

    @property
    def binned(self) -> BinnedRows:
        """The binned training set for the tree models, computed once even if they are fitted concurrently."""
        with self._binning:
            return self._binned

    @cached_property
    def _binned(self) -> BinnedRows:
        return BinnedRows.fit(self.train, self.class_sizes, self.seed, self.max_bins)

    @property
    def class_weights(self) -> list[float]:
        """Balanced class weights, which give every class the same total weight in the training set."""
        return [
            self.sizes["train"] / (len(CLASSES) * size) for size in self.class_sizes
        ]


@contextmanager
def prepare_training_data(
    rows: DataFrame, spec: SplitSpec = SplitSpec(), max_bins: int = MAX_BINS
) -> Iterator[TrainingData]:
    """Split a feature table and store the splits as temporary Parquet files for the duration of the context.

    Each fit reads only the splits it needs and caches what it iterates over. Fails if the training set lacks a class.
    """
    spark = rows.sparkSession
    with temporary_directory(spark, "split") as temp_dir:
        split_df = ensure_min_partitions(
            stratified_split(rows.select(YEAR, *FEATURES, TARGET), spec)
        )
        split_df.write.partitionBy("split").parquet(f"{temp_dir}/parts")
        split_df = spark.read.schema(split_df.schema).parquet(f"{temp_dir}/parts")
        counts = Counter(
            {
                (name, k): n
                for name, k, n in split_df.groupBy("split", TARGET).count().collect()
            }
        )
        class_sizes = [counts["train", k] for k in CLASSES]
        if 0 in class_sizes:
            raise InvalidDataError(
                f"the train part has no rows of class {class_sizes.index(0)}"
            )
        train, val, test = (
            split_df.filter(F.col("split") == name).drop("split")
            for name in SPLIT_NAMES
        )
        sizes = {name: sum(counts[name, k] for k in CLASSES) for name in SPLIT_NAMES}
        yield TrainingData(train, val, test, sizes, class_sizes, spec.seed)


def with_feature_vector(rows: DataFrame, input_cols: Sequence[str]) -> DataFrame:
    """Assemble ``input_cols`` into the ``features`` vector column that Spark ML expects."""
    return VectorAssembler(inputCols=list(input_cols), outputCol="features").transform(
        rows
    )
