"""NumPy kernels for tree scoring and gradient boosting, run by each task on its batch of rows.

This module is pickled by value into the task closures, so executors need NumPy but not this package.
Nodes use binary heap numbering: the root is 1, and node n has the children 2n and 2n + 1.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gradients are quantised to integer multiples of this unit, so their sums do not depend on summation order.
GRADIENT_UNIT = 2.0**-22

# The Poisson(1) CDF, scaled to the range of unsigned 32-bit integers.
POISSON_CDF_THRESHOLDS = [
    int(2**32 / math.e * sum(1 / math.factorial(n) for n in range(k + 1)))
    for k in range(11)
]

# Rows per chunk in long chains of array operations, sized to fit in the CPU cache.
CHUNK_SIZE = 16_000

# Features whose runs of equal bins average at least this many cells are aggregated per run instead of per cell.
MIN_RUN_CELLS = 32


def _chunk_slices(length: int) -> list[slice]:
    return [slice(start, start + CHUNK_SIZE) for start in range(0, length, CHUNK_SIZE)]


def uniform_draws(hashes: np.ndarray, draw_index: int) -> np.ndarray:
    """Return the uniform 32-bit draw at ``draw_index``, using each 64-bit hash as a SplitMix64 seed."""
    draws = np.empty(hashes.shape, np.uint32)
    for chunk in _chunk_slices(len(hashes)):
        state = hashes[chunk] + np.uint64((draw_index + 1) * 0x9E3779B97F4A7C15 % 2**64)
        state ^= state >> 30
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        draws[chunk] = state >> 32
    return draws


def bootstrap_counts(hashes: np.ndarray, tree_no: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's Poisson bootstrap sample."""
    draws = uniform_draws(hashes, tree_no)
    counts = np.zeros(len(hashes), np.uint8)
    for threshold in POISSON_CDF_THRESHOLDS[:5]:
        counts += (draws >= threshold).view(np.uint8)
    tail_indices = np.flatnonzero(counts == 5)
    counts[tail_indices] = np.searchsorted(
        POISSON_CDF_THRESHOLDS, draws[tail_indices], side="right"
    )
    return counts


def merge_rows_into_cells(block: tuple) -> tuple:
    """Merge consecutive rows with identical bins and label into one cell, since no tree can separate them.

    Returns the cell bins, cell labels, all row hashes, each cell's last row index and each feature's bin range.
    """
    bins, labels, hashes = block
    is_boundary = (bins[:, 1:] != bins[:, :-1]).any(axis=0) | (
        labels[1:] != labels[:-1]
    )
    last_row_indices = np.flatnonzero(np.append(is_boundary, True)).astype(np.int32)
    bin_ranges = list(zip(bins.min(axis=1).tolist(), bins.max(axis=1).tolist()))
    return (
        bins.take(last_row_indices, axis=1),
        labels.take(last_row_indices),
        hashes,
        last_row_indices,
        bin_ranges,
    )


def cell_sums(row_values: np.ndarray, last_row_indices: np.ndarray) -> np.ndarray:
    """Sum integer values over the rows of each cell."""
    cumulative_sums = (
        row_values.astype(np.int64, copy=False).cumsum().take(last_row_indices)
    )
    return np.ediff1d(cumulative_sums, to_begin=cumulative_sums[0])


def _values_at_depths(
    tree: tuple, features: np.ndarray, depths: Sequence[float]
) -> Iterator[np.ndarray]:
    """Traverse a tree for all rows at once and yield their node values at each depth. ``depths`` must be ascending."""
    _, tree_depth, feature, threshold, children, values = tree
    flat_features = features.ravel()
    row_starts = np.arange(len(features)) * features.shape[1]
    node_indices = np.zeros(len(features), np.intp)
    level = 0
    for target_depth in depths:
        while level < min(target_depth, tree_depth):
            goes_right = flat_features.take(
                row_starts + feature.take(node_indices)
            ) > threshold.take(node_indices)
            node_indices = children.take(2 * node_indices + goes_right)
            level = level + 1
        yield values.take(node_indices, axis=0)


def leaf_sums(
    trees: list[tuple],
    features: np.ndarray,
    limits: Sequence[tuple],
    hashes: np.ndarray | None,
) -> np.ndarray:
    """Return the three leaf value sums and the tree count, indexed by ``(n_trees, depth)`` limit and by row.

    If ``hashes`` is given, each tree contributes only to its out-of-bag rows.
    """
    sums = np.zeros((len(limits), len(features), 4))
    for tree in trees:
        rows = slice(None) if hashes is None else bootstrap_counts(hashes, tree[0]) == 0
        active_limits = sorted(
            (depth, index)
            for index, (n_trees, depth) in enumerate(limits)
            if tree[0] < n_trees
        )
        for (_, index), values in zip(
            active_limits,
            _values_at_depths(
                tree, features[rows], [depth for depth, _ in active_limits]
            ),
        ):
            sums[index, rows] += values
    return sums


def _traverse_tree(
    bins: np.ndarray, feature: np.ndarray, split_bin: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's node offset within level ``depth`` of a boosted tree. ``bins`` has shape (features, rows)."""
    offsets = np.zeros(bins.shape[1], np.min_scalar_type(2**depth))
    for level in range(depth):
        goes_right = np.zeros(len(offsets), bool)
        for node_offset, node in enumerate(range(2**level, 2 ** (level + 1))):
            goes_right |= (offsets == node_offset) & (
                bins[feature[node]] > split_bin[node]
            )
        offsets += offsets
        offsets += goes_right.view(np.uint8)
    return offsets


def smaller_children(
    bins: np.ndarray, feature: np.ndarray, split_bin: np.ndarray, level: int
) -> np.ndarray:
    """For each sibling pair at ``level`` of a boosted tree, return the offset of the node with fewer samples."""
    node_counts = np.bincount(
        _traverse_tree(bins, feature, split_bin, level), minlength=2**level
    )
    return np.arange(0, 2**level, 2) + node_counts.reshape(-1, 2).argmin(axis=1)


def advance_boosting_step(
    block: tuple,
    margins: np.ndarray,
    completed_step: tuple | None,
    step_no: int,
    subsample: float,
) -> tuple:
    """Apply ``completed_step``, if any, to the cell margins and subsample the rows for step ``step_no``.

    Returns the block, the updated margins and the number of sampled rows in each cell.
    """
    bins, _, hashes, last_row_indices, _ = block
    if completed_step:
        depth, *trees = completed_step
        margins = margins.copy()
        for class_margins, feature, split_bin, leaf_values in zip(margins, *trees):
            class_margins += leaf_values.take(
                _traverse_tree(bins, feature, split_bin, depth)
            )
    sample_counts = cell_sums(
        uniform_draws(hashes, step_no) < subsample * 2**32, last_row_indices
    )
    return block, margins, sample_counts.astype(np.min_scalar_type(sample_counts.max()))


def _gradients(
    margins: np.ndarray,
    labels: np.ndarray,
    sample_counts: np.ndarray,
    classes: Sequence[int],
) -> Iterator:
    """Yield each cell's softmax residual and Hessian per class, packed as a complex number so one addition sums both."""
    exp_margins = margins - np.maximum(np.maximum(margins[0], margins[1]), margins[2])
    np.exp(exp_margins, out=exp_margins)
    total = exp_margins[0] + exp_margins[1] + exp_margins[2]
    sample_counts = sample_counts.astype(np.float64)
    for k in classes:
        prob = exp_margins[k] / total
        packed = np.empty(len(labels), np.complex128)
        for gradient, component in (
            ((labels == k) - prob, packed.real),
            (prob * (1 - prob), packed.imag),
        ):
            gradient *= 1 / GRADIENT_UNIT
            np.multiply(np.rint(gradient, out=gradient), sample_counts, out=component)
        yield packed


def _find_constant_runs(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of features that rarely change between cells, and the bounds of runs where all are constant."""
    changes = bins[:, 1:] != bins[:, :-1]
    is_stable = np.array(
        [
            np.count_nonzero(changed) * MIN_RUN_CELLS <= len(changed)
            for changed in changes
        ]
    )
    return is_stable, np.flatnonzero(
        np.concatenate([[True], changes[is_stable].any(axis=0), [True]])
    )


def gradient_histograms(
    block: tuple,
    margins: np.ndarray,
    sample_counts: np.ndarray,
    partial_trees: tuple,
    bins_per_feature: list[int],
) -> np.ndarray:
    """Return gradient sums indexed by (residual or Hessian, tree, node, bin), with all features' bins concatenated.

    ``partial_trees`` holds the current level and, per tree, the split features and split bins chosen so far
    and the offsets of the nodes to aggregate.
    """
    (bins, labels, *_), (level, features, split_bins, node_offsets) = (
        block,
        partial_trees,
    )
    (is_stable, run_bounds), bin_offsets = _find_constant_runs(bins), np.cumsum(
        [0, *bins_per_feature[:-1]]
    )
    run_slots = np.ascontiguousarray(
        (bins.take(run_bounds[:-1], axis=1).T + bin_offsets)[:, is_stable]
    )
    varying_bins = bins[~is_stable]
    varying_offsets = bin_offsets[~is_stable].tolist()
    is_sampled = sample_counts > 0
    sums = np.zeros((*node_offsets.shape, sum(bins_per_feature)), np.complex128)

    def accumulate_gradients(
        first_tree: int, classes: Sequence[int], node: int, cells: slice | np.ndarray
    ) -> None:
        arrays = (
            margins[first_tree : first_tree + 3],
            labels,
            sample_counts,
            varying_bins,
        )
        if isinstance(cells, slice):
            chunk_arrays = [array[..., cells] for array in arrays]
            chunk_bounds = (run_bounds - cells.start).clip(0, CHUNK_SIZE)
        else:
            chunk_arrays = [array.take(cells, axis=-1) for array in arrays]
            chunk_bounds = cells.searchsorted(run_bounds)
        (runs,) = (chunk_bounds[1:] > chunk_bounds[:-1]).nonzero()
        starts = chunk_bounds.take(runs)
        slots = run_slots.take(runs, axis=0)
        columns = chunk_arrays.pop().astype(np.intp)
        for k, gradients in zip(classes, _gradients(*chunk_arrays, classes)):
            histograms = sums[first_tree + k, node]
            np.add.at(
                histograms,
                slots.ravel(),
                np.add.reduceat(gradients, starts).repeat(slots.shape[1]),
            )
            for bin_offset, column in zip(varying_offsets, columns):
                np.add.at(histograms[bin_offset:], column, gradients)

    for tree, (feature, split_bin, offsets) in enumerate(
        zip(features, split_bins, node_offsets.tolist())
    ):
        if level:
            node_assignments = _traverse_tree(bins, feature, split_bin, level)
            for node, offset in enumerate(offsets):
                (cells,) = ((node_assignments == offset) & is_sampled).nonzero()
                for chunk in _chunk_slices(len(cells)):
                    accumulate_gradients(
                        tree - tree % 3, [tree % 3], node, cells[chunk]
                    )
        elif tree % 3 == 0:
            for chunk in _chunk_slices(len(labels)):
                accumulate_gradients(tree, range(3), 0, chunk)
    return np.array([sums.real, sums.imag], np.int64)
