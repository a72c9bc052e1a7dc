"""Near-duplicate detection using MinHash LSH with tensored banding. Every edge is verified on the full shingle sets.

1. Documents with identical shingle sets collapse into one node. Each node gets a few half keys, and each
   pair of them forms a hash table key (Andoni and Indyk, "Near-Optimal Hashing Algorithms for Approximate Nearest
   Neighbor in High Dimensions", 2006). Nodes that share a table key form a bucket.
2. Every bucket member is compared with the bucket's leader, its smallest node id. This is linear in the
   bucket size and connects most of any near-duplicate cluster, however large.
3. Members that share a leader but remain in different components are prefiltered by parity bitmap, in tiles
   of bounded size, and the remaining candidate pairs are verified. Nodes that only share a passage are
   pruned beforehand by counting how many of their shingles occur in any other component.

The size, count and bitmap filters are exact bounds, and no bucket is capped or skipped. Every connection within
a bucket is therefore found without materializing all of its pairs. Joins on a half key, bucket, leader,
shingle or shingle set split hot keys across tasks to handle skew.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.components import connected_components
from riskscreen.llm.frames import (
    HotKeys,
    Materializer,
    document_key,
    select_documents_by_key,
    scratch_tables,
    text_or_empty,
    with_group_aggregates,
    row_struct,
)
from riskscreen.llm.minhash import (
    SimilaritySpec,
    are_similar,
    parity_bitmap,
    shingle_hashes,
    minhash_signature,
)
from riskscreen.session import materialize

BLOCK_NODES = 256
DISTANT_SIDE = -1
RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def _join_group_values(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """Join node rows to ``groups`` on ``key``. ``groups`` must be materialized and include each group's ``count``."""
    return HotKeys(groups, key).join(rows, groups.drop("count"), "node")


def _find_bucket_members(nodes: DataFrame, store: Materializer) -> DataFrame:
    """Return the distinct ``(node, leader)`` pairs across all LSH buckets, excluding self-pairs.

    A half key unique to one node cannot be part of a shared table key, so only shared half keys are paired.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = store(half_keys.groupBy("half").count().filter("count > 1"))
    sorted_half_keys = F.sort_array(F.collect_list("half")).alias("halves")
    node_half_keys = (
        _join_group_values(half_keys, shared_half_keys, "half")
        .groupBy("node")
        .agg(sorted_half_keys)
    )

    first_halves = node_half_keys.select(
        "node", "halves", F.posexplode("halves").alias("place", "first")
    )
    second_halves = F.slice("halves", F.col("place") + 2, F.size("halves"))
    table_keys = F.transform(second_halves, lambda second: F.xxhash64("first", second))
    node_buckets = first_halves.select("node", F.explode(table_keys).alias("bucket"))

    # Near duplicates collide in most hash tables, so deduplicate buckets with identical members.
    aggregates = (
        F.min("node").alias("leader"),
        F.count("*").alias("count"),
        F.bit_xor(F.xxhash64("node")).alias("members"),
    )
    shared_buckets = node_buckets.groupBy("bucket").agg(*aggregates).filter("count > 1")
    distinct_buckets = store(
        shared_buckets.groupBy("leader", "count", "members").agg(
            F.min("bucket").alias("bucket")
        )
    )
    return store(
        _join_group_values(node_buckets, distinct_buckets, "bucket")
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, spec: SimilaritySpec
) -> DataFrame:
    """Filter materialized ``(node, parent)`` pairs to those whose texts meet the similarity threshold."""
    with_texts = pairs
    for endpoint, other_endpoint in (("node", "parent"), ("parent", "node")):
        texts = candidates.select(
            F.col("node").alias(endpoint), F.col("text").alias(f"{endpoint}_text")
        )
        with_texts = HotKeys(pairs.groupBy(endpoint).count(), endpoint).join(
            with_texts, texts, other_endpoint
        )
    checked = with_texts.withColumn(
        "linked", are_similar(F.col("node_text"), F.col("parent_text"), spec)
    )
    return checked.filter("linked").select("node", "parent")


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return (
        rows.join(components, "node", "left")
        .withColumn("component", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _prune_members(
    members: DataFrame, candidates: DataFrame, spec: SimilaritySpec, store: Materializer
) -> DataFrame:
    """Keep members that can still gain an edge and assign each a ``side``, a group needing no internal comparisons.

    A node's exclusive shingles are those found in no other component. Too many of them rule out any new edge.
    A lower threshold rules out edges between the nodes that exceed it, so those nodes share ``DISTANT_SIDE``.
    """

    def filter_cross_component(rows: DataFrame, key: str) -> DataFrame:
        aggregates = (F.min("component") < F.max("component")).alias("mixed"), F.count(
            "*"
        ).alias("count")
        return _join_group_values(
            rows,
            store(rows.groupBy(key).agg(*aggregates).filter("mixed").drop("mixed")),
            key,
        )

    unresolved = filter_cross_component(members, "leader")
    texts = unresolved.select("node", "component").distinct().join(candidates, "node")
    shingle_sets = store(
        texts.select(
            "node",
            "component",
            "size",
            shingle_hashes(F.col("text"), spec).alias("shingle"),
        )
    )
    shingles = shingle_sets.withColumn("shingle", F.explode("shingle"))
    shared_counts = (
        filter_cross_component(shingles, "shingle").groupBy("node", "size").count()
    )

    percent = spec.min_percent
    eligible = unresolved.join(
        shared_counts.filter(f"100 * count >= {percent} * size"), "node"
    )
    is_distant = F.expr(
        f"node = component AND {100 + percent} * count < {2 * percent} * size"
    )
    side = F.when(is_distant, DISTANT_SIDE).otherwise(F.col("component"))
    return store(eligible.select("leader", "node", "component", side.alias("side")))


def _build_comparison_tiles(
    members: DataFrame, candidates: DataFrame, block_nodes: int, store: Materializer
) -> DataFrame:
    """Group ``members`` into tiles so that each pair on different sides is compared once per shared leader.

    The largest side and the remaining members are hashed into separate blocks. A tile pairs two blocks, but never
    two from the largest side, so the cost is linear for a large cluster with a few outliers.
    """
    side_counts = members.groupBy("leader", "side").count()
    largest = F.max(F.struct("count", "side"))
    total = F.sum("count")
    layouts = side_counts.groupBy("leader").agg(
        largest["side"].alias("main"),
        F.ceil(largest["count"] / block_nodes).alias("main_blocks"),
        F.ceil((total - largest["count"]) / block_nodes).alias("other_blocks"),
        total.alias("count"),
    )
    with_layout = _join_group_values(
        members, store(layouts.filter("other_blocks > 0")), "leader"
    )

    is_main = F.col("side") == F.col("main")
    member_hash = F.xxhash64("leader", "node")
    n_other = F.col("other_blocks")
    block = F.when(is_main, n_other + F.pmod(member_hash, "main_blocks")).otherwise(
        F.pmod(member_hash, n_other)
    )
    partner_blocks = F.sequence(
        F.lit(0), n_other + F.when(is_main, 0).otherwise(F.col("main_blocks")) - 1
    )
    replicated = with_layout.join(
        candidates.select("node", "size", "bitmap"), "node"
    ).select(
        "leader",
        F.struct("size", "node", "component", "bitmap", block.alias("block")).alias(
            "member"
        ),
        F.explode(partner_blocks).alias("partner"),
    )
    tile_key = F.least("member.block", "partner").alias("low"), F.greatest(
        "member.block", "partner"
    ).alias("high")
    return (
        replicated.groupBy("leader", *tile_key)
        .agg(F.collect_list("member").alias("members"))
        .drop("leader")
    )


def _filter_tile_pairs(
    low: int, high: int, members: list[dict], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield the cross-component pairs between a tile's blocks that pass the size and bitmap filters."""
    for member in members:
        bitmap = member["bitmap"]
        half_length = len(member["bitmap"]) // 2
        folded = int.from_bytes(bitmap[:half_length]) ^ int.from_bytes(
            bitmap[half_length:]
        )
        member["bits"] = {len(bitmap): int.from_bytes(bitmap), half_length: folded}
    high_block = sorted(
        (member for member in members if member["block"] == high),
        key=lambda member: member["size"],
    )
    sizes = [right["size"] for right in high_block]

    for left in (member for member in members if member["block"] == low):
        size = left["size"]
        for right in high_block[
            bisect_left(sizes, -(-size * percent // 100)) : bisect_right(
                sizes, size * 100 // percent
            )
        ]:
            if left["component"] == right["component"] or (
                low == high and left["node"] < right["node"]
            ):
                continue
            length = min(len(left["bitmap"]), len(right["bitmap"]))
            left_bits = left["bits"].get(length)
            right_bits = right["bits"].get(length)
            hamming_distance = (
                0
                if left_bits is None or right_bits is None
                else (left_bits ^ right_bits).bit_count()
            )
            if hamming_distance * (100 + percent) <= (size + right["size"]) * (
                100 - percent
            ):
                yield max(left["node"], right["node"]), min(left["node"], right["node"])


def _screened_pairs(tiles: DataFrame, spec: SimilaritySpec) -> DataFrame:
    def screen_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair_type = pa.struct([("node", pa.int64()), ("parent", pa.int64())])
        for batch in batches:
            rows = (tile.as_py() for tile in batch.to_struct_array())
            pairs = {
                pair
                for tile in rows
                for pair in _filter_tile_pairs(**tile, percent=spec.min_percent)
            }
            yield pa.RecordBatch.from_struct_array(pa.array(list(pairs), pair_type))

    return tiles.mapInArrow(screen_batches, "node bigint, parent bigint")


def _find_components(
    texts: DataFrame,
    nodes: DataFrame,
    spec: SimilaritySpec,
    block_nodes: int,
    store: Materializer,
) -> DataFrame:
    """Return the similarity graph's connected components as ``(node, parent)`` edges pointing to each root."""
    bucket_members = _find_bucket_members(nodes, store)
    candidate_ids = bucket_members.select(
        F.explode(F.array("node", "leader")).alias("node")
    ).distinct()
    candidate_nodes = nodes.join(candidate_ids, "node").select("key", "node", "size")
    candidate_texts = (
        texts.join(candidate_nodes, "key")
        .select("node", "size", "text")
        .dropDuplicates(["node"])
    )
    candidates = store(
        candidate_texts.withColumn("bitmap", parity_bitmap(F.col("text"), spec))
    )

    leader_edges = store(
        _verify_pairs(
            bucket_members.withColumnRenamed("leader", "parent"), candidates, spec
        )
    )
    components = connected_components(leader_edges, store)

    members = _prune_members(
        store(_with_component(bucket_members, components)), candidates, spec, store
    )
    pairs = _screened_pairs(
        _build_comparison_tiles(members, candidates, block_nodes, store), spec
    )
    cross_component_edges = store(
        _verify_pairs(store(pairs.distinct()), candidates, spec)
    )
    return connected_components(components.unionByName(cross_component_edges), store)


def _group_documents(
    docs: DataFrame,
    row: Column,
    id_col: str,
    text_col: str,
    spec: SimilaritySpec,
    block_nodes: int,
) -> DataFrame:
    """Return ``key, row, size`` for every row of ``docs``, plus ``first``, the smallest key in its component."""
    texts = docs.select(
        document_key(id_col, text_col), row, text_or_empty(text_col).alias("text")
    )

    def min_key(name: str) -> Column:
        return F.min(F.struct(F.col("key.id").isNull(), "key"))["key"].alias(name)

    with scratch_tables(docs.sparkSession, "near-dedup") as store:
        # Node ids are nondeterministic, so materialize them to keep them stable. No result depends on their values.
        signatures = texts.withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "set": minhash_signature(F.col("text"), spec),
            }
        )
        rows = store(signatures.select("key", "row", "node", "set.*"))
        non_empty = rows.filter("size > 0")
        aggregates = (
            F.min("node").alias("node"),
            F.min("size").alias("size"),
            F.any_value("halves").alias("halves"),
        )
        nodes = store(
            non_empty.groupBy("digest").agg(
                min_key("key"), F.count("*").alias("count"), *aggregates
            )
        )

        node_components = _with_component(
            nodes.select("digest", "node", "key"),
            _find_components(texts, nodes, spec, block_nodes, store),
        )
        canonical_keys = with_group_aggregates(
            node_components, ["component"], "node", min_key("first")
        ).select("digest", "first")
        grouped = (
            HotKeys(nodes, "digest")
            .join(non_empty, canonical_keys, "node")
            .select("key", "row", "size", "first")
        )
        empty_docs = rows.filter("size = 0").selectExpr(
            "key", "row", "size", "key AS first"
        )
        return materialize(grouped.unionByName(empty_docs), "near-copies")


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spec: SimilaritySpec = SimilaritySpec(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return every row with ``n_shingles``, ``component_id`` and ``kept`` added and the text column dropped.

    Text is split on ASCII whitespace, with A-Z lowercased and no truncation. A text shorter than one shingle
    uses its whole word sequence as its only shingle. ``component_id`` is the smallest id in the connected component
    (nulls last), and that document is kept. There are no false positives, and a similar pair is missed with
    ``spec.miss_probability``: by default about 1 in 75,000 pairs at similarity 0.8, and far fewer above it.

    A text that is null or has no words matches nothing and is kept. Duplicate rows all get the same result.
    Existing columns with the output names are overwritten, and empty input gives empty output.
    """
    grouped = _group_documents(
        docs,
        row_struct(docs, text_col, *RESULT_COLUMNS),
        id_col,
        text_col,
        spec,
        block_nodes,
    )
    return grouped.selectExpr(
        "row.*", "size AS n_shingles", "first.id AS component_id", "key = first AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spec: SimilaritySpec = SimilaritySpec(),
) -> DataFrame:
    """Return the full rows that :func:`find_near_duplicates` keeps, with repeated rows deduplicated."""
    grouped = _group_documents(
        docs, F.lit(0).alias("row"), id_col, text_col, spec, BLOCK_NODES
    )
    return select_documents_by_key(
        docs, grouped.filter("key = first"), id_col, text_col
    )
