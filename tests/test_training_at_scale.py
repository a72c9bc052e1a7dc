"""Tests for tree training optimizations that reduce runtime, memory use and data transfer. All data is synthetic."""

from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest

from riskscreen.models import boosting, kernels
from riskscreen.models.base import TrainingData
from riskscreen.models.tree_table import Forest
from riskscreen.schema import FEATURES, TARGET, YEAR
from riskscreen.session import run_concurrently

N_ROWS, N_CELLS = 6000, 60


@pytest.fixture(scope="module")
def data(spark):
    """Build distinct rows in four partitions that merge into few cells because they differ mostly by year."""
    columns = dict.fromkeys(FEATURES, "0") | {
        "imc": "id % 5 * 1d",
        "zona": "id % 4",
        TARGET: "id % 3",
        YEAR: "id",
    }
    df = spark.range(0, N_ROWS, 1, 4).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    return TrainingData(df, df, df, {"train": N_ROWS}, [N_ROWS // 3] * 3, seed=42)


def test_merges_identical_binned_rows_across_partitions_and_preserves_row_hashes(data):
    ((bins, labels, hashes, last_rows, _),) = data.binned.cells(N_ROWS).collect()
    assert len(set(zip(*bins, labels))) == len(labels) == N_CELLS
    assert len(set(hashes)) == N_ROWS
    assert (
        kernels.cell_sums(np.ones(N_ROWS, bool), last_rows).tolist()
        == [N_ROWS // N_CELLS] * N_CELLS
    )


def test_concurrent_fits_share_binned_data(spark, data):
    uncached_data = replace(data)
    assert (
        len(set(map(id, run_concurrently(spark, [lambda: uncached_data.binned] * 3))))
        == 1
    )


@pytest.mark.parametrize(("level", "offsets"), [(0, [0]), (1, [1]), (2, [1, 2])])
def test_cell_gradient_histograms_match_row_level_sums(level, offsets):
    rng = np.random.default_rng(3)
    bin_counts = [255, 3, 1, 2, 200]
    cells = np.array(
        [rng.integers(0, n_values, 20_000) for n_values in [*bin_counts, 3]], np.uint8
    )
    rows = cells.repeat(rng.integers(1, 4, cells.shape[1]), axis=1)
    bins = rows[:-1]
    labels = rows[-1]
    hashes = rng.integers(0, 2**63, rows.shape[1]).astype(np.uint64)
    block = kernels.merge_rows_into_cells((bins, labels, hashes))
    weights = np.array([[0.01], [0.0], [-0.02]])
    splits = np.tile([0, 0, 4, 4], (3, 1)), np.full((3, 4), 90, np.uint8)
    state = kernels.advance_boosting_step(block, weights * block[0][0], None, 7, 0.8)
    actual = kernels.gradient_histograms(
        *state, (level, *splits, np.tile(offsets, (3, 1))), bin_counts
    )

    exp_margins = np.exp(weights * bins[0])
    node_offsets = (2 * (bins[0] > 90) + (bins[4] > 90)) >> 2 - level
    for k, prob in enumerate(exp_margins / exp_margins.sum(axis=0)):
        for stat_idx, stat in enumerate([(labels == k) - prob, prob * (1 - prob)]):
            quantized = np.rint(stat / kernels.GRADIENT_UNIT) * (
                kernels.uniform_draws(hashes, 7) < 0.8 * 2**32
            )
            for node_idx, offset in enumerate(offsets):
                expected = [
                    np.bincount(col, quantized * (node_offsets == offset), n)
                    for col, n in zip(bins, bin_counts)
                ]
                assert (actual[stat_idx, k, node_idx] == np.concatenate(expected)).all()


@pytest.mark.parametrize(("level", "offsets"), [(0, [0]), (1, [1]), (2, [0, 3])])
def test_run_length_aggregation_matches_per_cell_sums_with_fewer_updates(
    level, offsets, monkeypatch
):
    rng = np.random.default_rng(5)
    bin_counts = [255, 2, 90, 3]
    n_cells = 40_000
    bins = np.array(
        [rng.integers(0, n_bins, n_cells) for n_bins in bin_counts], np.uint8
    )
    block = bins[:, np.lexsort(bins[[0, 2, 3, 1]])], rng.integers(
        0, 3, n_cells, np.uint8
    )
    state = block, rng.normal(size=(3, n_cells)), rng.integers(0, 4, n_cells, np.uint8)
    step = (
        level,
        np.tile([0, 0, 2, 3], (3, 1)),
        np.tile(np.uint8([0, 99, 40, 0]), (3, 1)),
        np.tile(offsets, (3, 1)),
    )

    def compute_histograms_and_count_updates():
        with monkeypatch.context() as patch:
            patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
            histograms = kernels.gradient_histograms(*state, step, bin_counts)
        return histograms, sum(len(call.args[1]) for call in add_spy.at.call_args_list)

    run_histograms, run_updates = compute_histograms_and_count_updates()
    monkeypatch.setattr(kernels, "MIN_RUN_CELLS", n_cells)
    cell_histograms, cell_updates = compute_histograms_and_count_updates()
    assert cell_histograms.any() and (run_histograms == cell_histograms).all()
    assert run_updates < 0.3 * cell_updates


def test_boosting_caches_one_set_of_margins_per_cell_and_no_gradients(
    data, monkeypatch
):
    original_sum_histograms = boosting._sum_histograms
    cached_sizes = set()

    def sum_histograms_spy(state, *args):
        cached_sizes.add(
            state.map(
                lambda block_state: sum(array.nbytes for array in block_state[1:])
            ).sum()
        )
        return original_sum_histograms(state, *args)

    monkeypatch.setattr(boosting, "_sum_histograms", sum_histograms_spy)
    boosting.fit_boosting(data, n_steps=1)
    assert cached_sizes == {N_CELLS * (3 * 8 + 1)}


@pytest.mark.parametrize("max_nodes", [100_000, 20_000], ids=["whole", "in slices"])
def test_forest_is_collected_once_and_compressed(spark, data, monkeypatch, max_nodes):
    id_exprs = "id div 8191 AS tree_no", "id % 8191 + 1 AS node_no"
    value_exprs = (
        "'imc' AS feature",
        "2d AS threshold",
        "0.25d AS p0",
        "0.75d AS p1",
        "0d AS p2",
    )
    nodes_df = spark.range(0, 4 * 8191, 1, 2).selectExpr(*id_exprs, *value_exprs)
    collected_sizes = []
    original_collect = type(nodes_df).collect
    original_to_arrow = type(nodes_df).toArrow

    def collect_spy(df):
        rows = original_collect(df)
        collected_sizes.extend(
            len(value)
            for row in rows
            for value in row
            if isinstance(value, bytes | bytearray)
        )
        return rows

    def to_arrow_spy(df):
        collected_sizes.append((table := original_to_arrow(df)).nbytes)
        return table

    monkeypatch.setattr(type(nodes_df), "collect", collect_spy)
    monkeypatch.setattr(type(nodes_df), "toArrow", to_arrow_spy)
    scored_df = Forest(nodes_df, max_nodes=max_nodes).add_mean_shares(
        data.train, FEATURES
    )
    assert scored_df.select("p1", "n_trees").distinct().collect() == [(0.75, 4)]
    assert 0 < sum(collected_sizes) < 8 * nodes_df.count()
