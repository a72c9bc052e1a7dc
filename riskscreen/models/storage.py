"""Model persistence. Each model directory contains the classifier and a manifest that includes the scaler."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from riskscreen.models.base import RiskModel
from riskscreen.models.boosting import BoostedTrees
from riskscreen.models.naive_bayes import GaussianClasses
from riskscreen.models.network import Network
from riskscreen.models.tree_table import Forest
from riskscreen.operators.scaling import Scaler
from riskscreen.schema import FEATURES, TARGET
from riskscreen.sources import files

MANIFEST = "model.json"
CLASSIFIERS = {
    "DecisionTree": Forest,
    "RandomForest": Forest,
    "GradientBoosting": BoostedTrees,
    "MLP": Network,
    "NaiveBayes": GaussianClasses,
}


def save_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Write a model to a new directory. The manifest is written last, so an incomplete save is never loaded."""
    model.classifier.save(spark, f"{path}/classifier")
    manifest = {
        "model_type": model.model_type,
        "params": dict(model.params),
        "features": FEATURES,
        "target": TARGET,
        "scaler": model.scaler and asdict(model.scaler),
    }
    files.create_json(spark, f"{path}/{MANIFEST}", manifest)


def is_saved(spark: SparkSession, path: str) -> bool:
    """Return whether a complete model exists at ``path``."""
    return files.exists(spark, f"{path}/{MANIFEST}")


def load_model(spark: SparkSession, path: str) -> RiskModel:
    """Load a model written by :func:`save_model`."""
    manifest = files.read_json(spark, f"{path}/{MANIFEST}")
    classifier = CLASSIFIERS[manifest["model_type"]].load(spark, f"{path}/classifier")
    scaler = manifest["scaler"] and Scaler(**manifest["scaler"])
    return RiskModel(manifest["model_type"], manifest["params"], classifier, scaler)
