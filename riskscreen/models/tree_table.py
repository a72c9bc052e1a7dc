"""Scoring with trees that are stored as a table, one node per row.

A node is ``(tree_no, node_no, feature, threshold, p0, p1, p2)``. The root is node 1. From node n a
row goes to 2n if its feature is at most the threshold, else to 2n + 1. Traversal stops if the split
is incomplete or that child is missing. Trees, forests and boosted trees all use this schema.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscreen.functions.classes import argmax_class
from riskscreen.models import kernels
from riskscreen.operators.relational import collect_small
from riskscreen.schema import FEATURES, PROBABILITY_COLUMNS, ddl
from riskscreen.session import materialize

NODE_SCHEMA = f"tree_no bigint, node_no bigint, feature string, threshold double, {ddl(PROBABILITY_COLUMNS, 'double')}"
SUMS = (*PROBABILITY_COLUMNS, "n_trees")

# About 200 MB in each Python worker.
MAX_BROADCAST_NODES = 3_000_000

# (n_trees, max_depth): use only the first n_trees trees, truncated at max_depth.
TreeLimits = tuple[float, float]
NO_TREE_LIMITS = (math.inf, math.inf)


def _build_tree_arrays(
    tree_no: int,
    node_no: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    *class_values: np.ndarray,
) -> tuple:
    """Convert a tree's sorted nodes to arrays. A node points to itself for a missing child or an incomplete split."""
    has_split = (feature >= 0) & ~np.isnan(threshold)
    child_no = 2 * node_no[:, None] + [0, 1]
    child_indices = np.searchsorted(node_no, child_no).clip(max=len(node_no) - 1)
    children = np.where(
        has_split[:, None] & (node_no[child_indices] == child_no),
        child_indices,
        np.arange(len(node_no))[:, None],
    )
    depth = int(node_no[-1]).bit_length() - 1
    values = np.column_stack([*class_values, np.ones(len(node_no))])
    return tree_no, depth, feature.clip(min=0), threshold, children.ravel(), values


def _build_ensembles(nodes: pa.Table) -> dict[int, list[tuple]]:
    ensembles = defaultdict(list)
    for (key, tree_no), tree in (
        nodes.sort_by("node_no").to_pandas().groupby(["key", "tree_no"])
    ):
        columns = ("node_no", "feature", "threshold", *PROBABILITY_COLUMNS)
        ensembles[key].append(
            _build_tree_arrays(
                int(tree_no), *(tree[name].to_numpy() for name in columns)
            )
        )
    return dict(ensembles)


def _collect_nodes(nodes: DataFrame) -> pa.Table:
    """Collect nodes to the driver for broadcasting. Batches are compressed for transfer, as most values repeat."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sink = pa.BufferOutputStream()
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"nodes": [sink.getvalue().to_pybytes()]})

    tables = [
        pa.ipc.open_stream(payload).read_all()
        for (payload,) in nodes.mapInArrow(compress, "nodes binary").collect()
    ]
    return pa.concat_tables(tables) if tables else nodes.limit(0).toArrow()


def _score_ensembles(
    ensembles: Broadcast,
    key: Column,
    input_struct: Column,
    limits: Sequence[TreeLimits],
    output_cols: Sequence[str],
) -> Column:
    """Score each row with its broadcast ensemble, returning a struct of :data:`SUMS` per limit as ``output_cols``."""

    @F.pandas_udf(ddl(output_cols, "double"))
    def walk_trees(keys: pd.Series, input_pdf: pd.DataFrame) -> pd.DataFrame:
        sums = np.zeros((len(input_pdf), len(output_cols)))
        for ensemble_key, trees in ensembles.value.items():
            if (mask := keys.to_numpy() == ensemble_key).any():
                features = np.ascontiguousarray(
                    input_pdf.iloc[mask, : len(FEATURES)], np.float64
                )
                hashes = (
                    input_pdf["hash"].to_numpy()[mask].view(np.uint64)
                    if "hash" in input_pdf
                    else None
                )
                sums[mask] = np.hstack(
                    kernels.leaf_sums(trees, features, limits, hashes)
                )
        return pd.DataFrame(sums, columns=output_cols)

    return walk_trees(key, input_struct)


class TreeTable:
    """The trees in ``nodes``: one ensemble, or one per value of the integer column ``key``.

    Trees are broadcast to avoid a shuffle when scoring. Above ``max_nodes`` nodes, they are broadcast in slices
    of whole trees, with one pass over the data per slice; each slice is released before the next is read.
    """

    def __init__(
        self,
        nodes: DataFrame,
        key: str | None = None,
        max_nodes: int = MAX_BROADCAST_NODES,
    ):
        self.nodes = nodes
        self._key = F.col(key) if key else F.lit(0)
        self._max_nodes = max_nodes
        self._whole: Broadcast | None = None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeTable":
        """Load trees written by :meth:`save`."""
        return cls(spark.read.schema(NODE_SCHEMA).parquet(path))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the nodes as a Parquet table."""
        self.nodes.write.parquet(path)

    def is_empty(self) -> bool:
        """Return whether the table contains no trees."""
        return self._coded_nodes().isEmpty()

    def release(self) -> None:
        """Destroy the broadcast trees. Unevaluated DataFrames that depend on them become unusable."""
        if self._whole:
            self._whole.destroy()
            self._whole = None

    def add_leaf_sums(
        self,
        df: DataFrame,
        input_cols: Sequence[str | Column],
        limits: Sequence[TreeLimits] = (NO_TREE_LIMITS,),
        output_cols: Sequence[str] = SUMS,
    ) -> DataFrame:
        """Add each row's summed leaf values as ``p0``..``p2`` and its tree count as ``n_trees``.

        With multiple ``limits``, ``output_cols`` lists those four columns for each in order. If the last input
        column is named ``hash``, each row is scored only by the trees for which it is out-of-bag.
        """

        def accumulate_sums(acc_df: DataFrame, ensembles: Broadcast) -> DataFrame:
            scored_df = acc_df.withColumn(
                "_sums",
                _score_ensembles(
                    ensembles, self._key, F.struct(*input_cols), limits, output_cols
                ),
            )
            return scored_df.withColumns(
                {name: F.col(name) + F.col("_sums")[name] for name in output_cols}
            ).drop("_sums")

        sc = df.sparkSession.sparkContext
        df = df.withColumns(dict.fromkeys(output_cols, F.lit(0.0)))
        if not self._whole and self._coded_nodes().count() <= self._max_nodes:
            self._whole = sc.broadcast(
                _build_ensembles(_collect_nodes(self._coded_nodes()))
            )
        if self._whole:
            return accumulate_sums(df, self._whole)
        for slice_df in self._slices():
            ensembles = sc.broadcast(_build_ensembles(_collect_nodes(slice_df)))
            df = materialize(accumulate_sums(df, ensembles), "leaf-sums")
            ensembles.destroy()
        return df

    def _coded_nodes(self) -> DataFrame:
        feature_index = (
            F.zeroifnull(F.array_position(F.lit(list(FEATURES)), F.col("feature"))) - 1
        )
        return self.nodes.where(F.col("node_no") >= 1).select(
            self._key.alias("key"),
            "tree_no",
            "node_no",
            feature_index.alias("feature"),
            "threshold",
            *PROBABILITY_COLUMNS,
        )

    def _slices(self) -> Iterator[DataFrame]:
        nodes = self._coded_nodes()
        slices = defaultdict(list)
        n_nodes = 0
        for key, tree_no, tree_size in sorted(
            collect_small(nodes.groupBy("key", "tree_no").count())
        ):
            slices[n_nodes // self._max_nodes].append(
                F.array(F.lit(key), F.lit(tree_no)).cast("array<bigint>")
            )
            n_nodes += tree_size
        return (
            nodes.where(F.array("key", "tree_no").between(tree_ids[0], tree_ids[-1]))
            for tree_ids in slices.values()
        )


class Forest(TreeTable):
    """An ensemble that averages the class probabilities of its trees. Also represents a single decision tree."""

    def add_probabilities(self, df: DataFrame, input_cols: Sequence[str]) -> DataFrame:
        """Add the class probability columns ``p0``..``p2``, which are null for rows whose ensemble has no trees."""
        return self.add_mean_shares(df, input_cols).drop("n_trees")

    def add_mean_shares(
        self, df: DataFrame, input_cols: Sequence[str], oob_hash: Column | None = None
    ) -> DataFrame:
        """Add the mean probabilities ``p0``..``p2`` and ``n_trees``.

        Pass the row hash as ``oob_hash`` to score each row only with the trees for which it is out-of-bag.
        """
        input_cols = (
            input_cols if oob_hash is None else [*input_cols, oob_hash.alias("hash")]
        )
        means = {name: F.try_divide(name, "n_trees") for name in PROBABILITY_COLUMNS}
        return self.add_leaf_sums(df, input_cols).withColumns(means)

    def predict_cuts(
        self, df: DataFrame, input_cols: Sequence[str], limits: Sequence[TreeLimits]
    ) -> DataFrame:
        """Return each row once per limit, with the limit's ``_index`` and ``predicted`` class, in one traversal."""
        cols_by_limit = [
            [f"{name}_{index}" for name in SUMS] for index in range(len(limits))
        ]
        predictions = (
            argmax_class([F.try_divide(name, n_trees) for name in sum_cols])
            for *sum_cols, n_trees in cols_by_limit
        )
        sums_df = self.add_leaf_sums(
            df, input_cols, limits, [name for cols in cols_by_limit for name in cols]
        )
        return sums_df.select(
            *df.columns,
            F.posexplode(F.array(*predictions)).alias("_index", "predicted"),
        )

    def cut_to(self, n_trees: int, max_depth: int) -> "Forest":
        """Return a forest of the first ``n_trees`` trees, truncated at ``max_depth``."""
        return Forest(
            self.nodes.where(
                (F.col("tree_no") < n_trees) & (F.col("node_no") < 2 ** (max_depth + 1))
            )
        )
