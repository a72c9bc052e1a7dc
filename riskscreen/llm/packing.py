"""Best-fit decreasing bin packing of document pieces into training sequences.

Pieces are repartitioned evenly into shards, regardless of their ids, and each shard is sorted by descending length.
A task then streams through its shard and assigns each piece to the fullest sequence that can still hold it,
found in logarithmic time with a segment tree over the remaining capacities. All shards have the same length
distribution, so the sharding overhead is about one partially filled sequence per shard.

This follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskscreen.errors import InvalidDataError
from riskscreen.llm.frames import quoted_col, row_struct
from riskscreen.session import materialize

SHARD_PIECES = 50_000
SHARD_SHIFT = 32


class BestFitPacker:
    """Best-fit bin packer that indexes open sequences by remaining capacity.

    Leaf ``r`` of the segment tree holds ``r`` if some sequence has exactly that capacity left, and -1
    otherwise. Each internal node holds the maximum of its children.
    """

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.n_sequences = 0
        self._first_leaf = 1 << capacity.bit_length()
        self._most_room = [-1] * (2 * self._first_leaf)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one if none fits, and return ``(sequence, offset)``."""
        if self._most_room[1] < length:
            sequence = self.n_sequences
            remaining = self.capacity
            self.n_sequences += 1
        else:
            remaining = self._tightest(length)
            sequence = self._with_room[remaining].pop()
            self._refresh(remaining)
        self._with_room[remaining - length].append(sequence)
        self._refresh(remaining - length)
        return sequence, self.capacity - remaining

    def _tightest(self, length: int) -> int:
        node = 1
        while node < self._first_leaf:
            node = 2 * node + (self._most_room[2 * node] < length)
        return node - self._first_leaf

    def _refresh(self, remaining: int) -> None:
        tree = self._most_room
        node = self._first_leaf + remaining
        tree[node] = remaining if self._with_room[remaining] else -1
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def pack_best_fit(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    shard_pieces: int = SHARD_PIECES,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Sequences are filled contiguously from offset 0.

    Every row is packed, including duplicates, and a null length counts as 0. Pieces of equal length are packed
    in input order. Existing columns with the output names are overwritten, and empty input gives empty output.
    Raises ``InvalidDataError`` if a length is negative or exceeds ``capacity``.
    """
    length = F.zeroifnull(quoted_col(length_col)).alias("length")
    # Materialized row ids break ties, so a task retried after executor loss produces the same packing.
    row_id = F.monotonically_increasing_id().alias("number")
    materialized = materialize(
        pieces.select(row_struct(pieces, "sequence_id", "offset"), length, row_id),
        "pieces",
    )
    n_pieces, n_invalid = materialized.agg(
        F.count("*"), F.count_if(~F.col("length").between(0, capacity))
    ).first()
    if n_invalid:
        raise InvalidDataError(
            f"{n_invalid} pieces do not fit a sequence of {capacity} tokens"
        )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity)
        for batch in batches:
            placements = np.array(
                [packer.place(size) for size in batch["length"].to_pylist()], np.int64
            )
            yield pa.record_batch(
                [batch["row"], placements[:, 0], placements[:, 1]],
                ["row", "sequence", "offset"],
            )

    shards = materialized.repartition(max(1, math.ceil(n_pieces / shard_pieces)))
    schema = StructType(
        [
            materialized.schema["row"],
            StructField("sequence", LongType()),
            StructField("offset", LongType()),
        ]
    )
    shard_base_id = F.shiftleft(F.spark_partition_id().cast("bigint"), SHARD_SHIFT)
    packed = shards.sortWithinPartitions(F.desc("length"), "number").mapInArrow(
        pack_partition, schema
    )
    return packed.select(
        "row.*", (shard_base_id + F.col("sequence")).alias("sequence_id"), "offset"
    )


def assemble_sequences(packed: DataFrame, ids_col: str = "ids") -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids`` and the start ``offsets`` of its pieces."""
    pieces = F.sort_array(
        F.collect_list(F.struct("offset", quoted_col(ids_col).alias("ids")))
    ).alias("pieces")
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    return sequences.select(
        "sequence_id",
        concatenated_ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )
