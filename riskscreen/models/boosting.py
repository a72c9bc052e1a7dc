"""Gradient-boosted trees for three classes, trained with the multiclass softmax loss.

Spark ML only supports binary boosted classifiers. Here the binned training rows are cached in blocks, with one
set of margins per cell (a group of identical rows). Each pass grows one tree level: tasks build small gradient
histograms, Spark aggregates them, and splits are chosen from the totals. Only the smaller of two siblings is
aggregated; the other is derived by histogram subtraction from the parent. Trees for all classes and all
learning rates in a search share each pass. Each step is completed and applied to the margins before the next.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscreen.functions.classes import with_softmax
from riskscreen.models import kernels
from riskscreen.models.base import RiskModel, TrainingData
from riskscreen.models.growing import sum_blocks
from riskscreen.models.selection import Trial, compare
from riskscreen.models.tree_table import NODE_SCHEMA, TreeTable
from riskscreen.schema import CLASSES, FEATURES, PROBABILITY_COLUMNS
from riskscreen.session import get_checkpoint_root, materialize

LEARNING_RATES = (0.30, 0.10, 0.05, 0.02)
DEFAULT_LEARNING_RATE = 0.05
SEARCH_STEPS = 100
FINAL_STEPS = 200

LEAF_REGULARIZATION = 1.0
MARGINS_PER_TASK = 1_000_000
PROBE_CELLS = 4_000
STEPS_PER_CHECKPOINT = 10


class BoostedTrees(TreeTable):
    """A tree ensemble whose leaves hold additive updates to the class margins."""

    def add_probabilities(
        self, rows: DataFrame, input_cols: Sequence[str]
    ) -> DataFrame:
        """Add ``p0``..``p2``, the softmax of the summed margins."""
        margins = self.add_leaf_sums(rows, input_cols).drop("n_trees")
        return with_softmax(margins, [F.col(name) for name in PROBABILITY_COLUMNS])


@dataclass
class _BoostingStep:
    """One boosting step: a tree per learning rate and class, stored as arrays indexed by (tree, node)."""

    feature: np.ndarray
    cut: np.ndarray
    level: int = 0
    leaves: np.ndarray | None = None

    def grow(
        self, histograms: np.ndarray, widths: Sequence[int], rates: np.ndarray
    ) -> None:
        """Apply the highest-gain split to each node in the current level and set child leaf values by a Newton step.

        A split after a feature's last bin sends all rows left, which represents no split.
        """
        cumsums = [
            hist.cumsum(axis=-1)
            for hist in np.split(histograms, np.cumsum(widths)[:-1], axis=-1)
        ]
        child_sums = np.stack(
            [
                np.concatenate(cumsums, -1),
                np.concatenate([c[..., -1:] - c for c in cumsums], -1),
            ]
        )
        child_sums = child_sums * kernels.GRADIENT_UNIT
        residual = child_sums[:, 0]
        hessian = child_sums[:, 1] + LEAF_REGULARIZATION
        best_split = (residual**2 / hessian).sum(axis=0).argmax(axis=-1)
        newton_step = np.stack(
            np.take_along_axis(
                residual / hessian, best_split[None, ..., None], axis=-1
            ),
            axis=-1,
        )

        nodes = slice(2**self.level, 2 ** (self.level + 1))
        self.feature[:, nodes] = np.repeat(np.arange(len(widths)), widths)[best_split]
        self.cut[:, nodes] = np.concatenate([np.arange(n_bins) for n_bins in widths])[
            best_split
        ]
        self.leaves = (
            rates[:, None]
            * (1 - 1 / len(CLASSES))
            * newton_step.reshape(len(rates), -1)
        )
        self.level += 1


def _sum_histograms(
    state: RDD, step: _BoostingStep, offsets: np.ndarray, widths: list[int]
) -> np.ndarray:
    """Aggregate histograms in one pass for the nodes at each tree's ``offsets`` in the step's current level."""
    tree_state = step.level, step.feature, step.cut, offsets
    return sum_blocks(
        state.map(
            lambda block_state: kernels.gradient_histograms(
                *block_state, tree_state, widths
            )
        )
    )


def _child_histograms(
    state: RDD,
    step: _BoostingStep,
    parents: np.ndarray,
    widths: list[int],
    sample: np.ndarray,
) -> np.ndarray:
    """Compute the current level's histograms. ``sample`` picks the cheaper sibling and does not affect the result."""
    offsets = np.array(
        [
            kernels.smaller_children(sample, *tree, step.level)
            for tree in zip(step.feature, step.cut)
        ]
    )
    smaller_hists = _sum_histograms(state, step, offsets, widths)
    left = np.where(offsets[..., None] % 2 == 0, smaller_hists, parents - smaller_hists)
    return np.stack([left, parents - left], axis=3).reshape(
        2, len(offsets), 2**step.level, -1
    )


def _advance(
    state: RDD, prev_step: _BoostingStep | None, step_idx: int, subsample: float
) -> RDD:
    """Apply ``prev_step`` to each block's margins and draw the subsample for step ``step_idx``."""
    prev_trees = prev_step and (
        prev_step.level,
        prev_step.feature,
        prev_step.cut,
        prev_step.leaves,
    )
    next_state = state.map(
        lambda block_state: kernels.advance_boosting_step(
            *block_state[:2], prev_trees, step_idx, subsample
        )
    )
    # The blocks are already bytes, and a serialized storage level would decompress them on every pass.
    next_state.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    if step_idx % STEPS_PER_CHECKPOINT == STEPS_PER_CHECKPOINT - 1:
        next_state.checkpoint()
    return next_state


def _boost(
    state: RDD,
    n_rows: int,
    steps: list[_BoostingStep],
    depth: int,
    widths: list[int],
    rates: np.ndarray,
    subsample: float,
) -> None:
    """Run the boosting steps sequentially, growing each step's trees to ``depth``."""
    root_offsets = np.zeros((len(rates), 1), np.intp)
    stride = 1 + n_rows // PROBE_CELLS
    try:
        for step_idx, (prev_step, step) in enumerate(zip([None, *steps], steps)):
            prev_state, state = state, _advance(state, prev_step, step_idx, subsample)
            histograms = _sum_histograms(state, step, root_offsets, widths)
            prev_state.unpersist()
            if step_idx == 0:
                sample = np.hstack(
                    state.map(
                        lambda block_state: block_state[0][0][:, ::stride]
                    ).collect()
                )
            step.grow(histograms, widths, rates)
            while step.level < depth:
                histograms = _child_histograms(state, step, histograms, widths, sample)
                step.grow(histograms, widths, rates)
    finally:
        state.unpersist()


def _node_table(
    steps: Sequence[_BoostingStep],
    trees: slice,
    edges: list[np.ndarray],
    priors: np.ndarray,
) -> pa.Table:
    """Build the node table for one model's ``trees`` across all steps, adding the priors to the first step's leaves."""
    feature = np.concatenate([step.feature[trees, 1:] for step in steps])
    split_bin = np.concatenate([step.cut[trees, 1:] for step in steps])
    leaves = np.concatenate([step.leaves[trees] for step in steps])
    leaves[: len(CLASSES)] += priors[trees, None]

    edge_offsets = np.cumsum([0, *map(len, edges)])
    names = np.hstack(
        [np.array(FEATURES, object)[feature], np.full(leaves.shape, None)]
    )
    thresholds = np.hstack(
        [
            np.concatenate(edges)[edge_offsets[feature] + split_bin],
            np.full(leaves.shape, np.nan),
        ]
    )
    values = np.hstack([np.zeros(feature.shape), leaves])
    tree_no, offset = np.indices(values.shape)
    columns = {
        "tree_no": tree_no,
        "node_no": offset + 1,
        "feature": names,
        "threshold": thresholds,
    }
    columns |= {
        PROBABILITY_COLUMNS[k]: np.where(tree_no % len(CLASSES) == k, values, 0.0)
        for k in CLASSES
    }
    return pa.table(
        {
            name: pa.array(column.ravel(), from_pandas=True)
            for name, column in columns.items()
        }
    )


def fit_boosting_models(
    data: TrainingData,
    learning_rates: Sequence[float],
    n_steps: int,
    max_depth: int = 4,
    subsample: float = 0.8,
) -> list[RiskModel]:
    """Fit one unweighted model per learning rate on unscaled features, sharing each pass over the data."""
    spark = data.train.sparkSession
    get_checkpoint_root(spark)
    edges = data.binned.edges
    rates = np.repeat(learning_rates, len(CLASSES))
    priors = np.tile(
        np.log(np.divide(data.class_sizes, data.sizes["train"])), len(learning_rates)
    )
    steps = [
        _BoostingStep(*np.zeros((2, len(rates), 2**max_depth), np.uint8))
        for _ in range(n_steps)
    ]
    blocks = data.binned.cells(MARGINS_PER_TASK // len(rates))
    initial_state = blocks.map(
        lambda block: (block, np.repeat(priors[:, None], len(block[1]), axis=1))
    )
    _boost(
        initial_state,
        data.binned.size,
        steps,
        max_depth,
        [len(bin_edges) for bin_edges in edges],
        rates,
        subsample,
    )

    params = {"n_steps": n_steps, "max_depth": max_depth, "subsample": subsample}
    params |= {"max_bins": data.max_bins, "seed": data.seed}
    models = []
    for index, rate in enumerate(learning_rates):
        nodes = _node_table(
            steps,
            slice(index * len(CLASSES), (index + 1) * len(CLASSES)),
            edges,
            priors,
        )
        trees = BoostedTrees(
            materialize(spark.createDataFrame(nodes, NODE_SCHEMA), "tree-nodes")
        )
        models.append(
            RiskModel("GradientBoosting", {"learning_rate": rate, **params}, trees)
        )
    return models


def fit_boosting(
    data: TrainingData,
    learning_rate: float = DEFAULT_LEARNING_RATE,
    n_steps: int = FINAL_STEPS,
) -> RiskModel:
    """Fit a gradient-boosted model with the given learning rate."""
    return fit_boosting_models(data, [learning_rate], n_steps)[0]


def search_boosting(
    data: TrainingData,
    learning_rates: Sequence[float] = LEARNING_RATES,
    n_steps: int = SEARCH_STEPS,
) -> list[Trial]:
    """Run a grid search over ``learning_rates``."""
    return compare(
        data,
        fit_boosting_models(data, learning_rates, n_steps),
        learning_rate=DEFAULT_LEARNING_RATE,
    )
