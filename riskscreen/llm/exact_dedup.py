"""Exact deduplication using composable polynomial fingerprints and byte-for-byte verification.

The fingerprint of bytes ``b`` consists of their length and ``sum(b[i] * BASE**i)`` modulo each of two primes.
Since ``hash(a + b) = hash(a) + BASE**len(a) * hash(b)``, the chunks of a large
document can be hashed by separate tasks and combined with a sum.

Fingerprints only identify candidate groups. Each member is compared chunk by chunk with its group's
representative (``leader``), with the members on the streamed side of the join. Mismatched members form new
groups, so hash collisions never merge distinct texts. Member texts are filtered at scan time, so texts
without a candidate duplicate need not be shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm.frames import (
    Materializer,
    ascii_lower,
    document_key,
    plan_file_batches,
    select_documents_by_key,
    bind_once,
    scratch_tables,
    source_file_bucket,
    text_or_empty,
    with_group_aggregates,
    row_struct,
)
from riskscreen.session import materialize, run_concurrently

HASH_BASE = 1_000_003
DUPLICATES_PER_SALT = 64
RESULT_COLUMNS = ("keep_id", "group_size", "kept")


@dataclass(frozen=True)
class FingerprintSpec:
    """Settings for ASCII case folding, chunk size (up to 16 MiB), prime moduli (below 2**31) and broadcast size limit."""

    ignore_case: bool = True
    chunk_bytes: int = 1 << 16
    primes: tuple[int, ...] = (2_147_483_647, 2_147_483_629)
    broadcast_bytes: int = 16 << 20

    @property
    def residues(self) -> list[str]:
        """The fingerprint's residue column names, one per prime."""
        return [f"residue_{i}" for i in range(len(self.primes))]


def _powers(primes: np.ndarray, min_count: int) -> np.ndarray:
    """Compute at least ``min_count`` powers of the hash base modulo each prime, with one row per prime."""
    powers = np.ones((len(primes), 1), np.int64)
    while powers.shape[1] < min_count:
        multiplier = powers[:, -1:] * HASH_BASE % primes[:, None]
        powers = np.hstack([powers, powers * multiplier % primes[:, None]])
    return powers


def _chunk_term(chunk: Column, offset: Column, spec: FingerprintSpec) -> Column:
    """Compute a chunk's contribution to its document's residues: the chunk hash shifted by ``offset`` bytes."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in spec.residues))
    def compute_shifted_hashes(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        primes = np.array(spec.primes)
        powers = _powers(primes, spec.chunk_bytes)
        for chunks, offsets in batches:
            terms = np.empty((len(primes), len(chunks)), np.int64)
            for i, (value, byte_offset) in enumerate(zip(chunks, offsets.to_pylist())):
                data = value.as_py().lower() if spec.ignore_case else value.as_py()
                chunk_hash = (
                    powers[:, : len(data)] @ np.frombuffer(data, np.uint8) % primes
                )
                terms[:, i] = (
                    chunk_hash
                    * [pow(HASH_BASE, byte_offset, prime) for prime in spec.primes]
                    % primes
                )
            yield pa.StructArray.from_arrays(list(terms), spec.residues)

    return compute_shifted_hashes(chunk, offset).alias("term")


def _explode_chunks(data: Column, size: int) -> Column:
    """Explode a binary value into ``chunk_no, chunk`` rows. An empty value yields one empty chunk."""

    def split_into_chunks(value: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.octet_length(value), F.lit(1)), F.lit(size)
        )
        return F.transform(starts, lambda start: F.substring(value, start, size))

    return F.posexplode(bind_once(data, split_into_chunks)).alias("chunk_no", "chunk")


def _compute_fingerprints(
    texts_df: DataFrame, spec: FingerprintSpec, materializer: Materializer
) -> DataFrame:
    """Replace ``text`` with ``fingerprint``. The first chunk is hashed at scan time, the rest after a shuffle."""
    data = F.col("text").cast("binary")
    other_cols = texts_df.drop("text").columns
    head_term = _chunk_term(F.substring(data, 1, spec.chunk_bytes), F.lit(0), spec)
    tail_bytes = F.substr(data, F.lit(spec.chunk_bytes + 1)).alias("rest")
    heads_df = materializer(
        texts_df.select(
            *other_cols, F.octet_length("text").alias("length"), head_term, tail_bytes
        )
    )

    chunks_df = heads_df.filter(F.col("length") > spec.chunk_bytes).select(
        "key", _explode_chunks(F.col("rest"), spec.chunk_bytes)
    )
    offset = (F.col("chunk_no").cast("bigint") + 1) * spec.chunk_bytes
    terms_df = chunks_df.dropDuplicates(["key", "chunk_no"]).select(
        "key", _chunk_term(F.col("chunk"), offset, spec)
    )
    tail_sums_df = materializer(
        terms_df.groupBy("key").agg(
            *(F.sum(f"term.{name}").alias(name) for name in spec.residues)
        )
    )

    moduli = zip(spec.residues, spec.primes)
    residue_cols = [
        ((F.col(f"term.{name}") + F.zeroifnull(name)) % prime).alias(name)
        for name, prime in moduli
    ]
    return heads_df.join(tail_sums_df, "key", "left").select(
        *other_cols, F.struct("length", *residue_cols).alias("fingerprint")
    )


def _with_representatives(rows: DataFrame) -> DataFrame:
    """Add ``leader`` (the maximum key) and ``group_size`` for each fingerprint group."""
    aggregates = F.max("key").alias("leader"), F.count("*").alias("group_size")
    return with_group_aggregates(
        rows.select("key", "row", "file", "fingerprint"),
        ["fingerprint"],
        "key",
        *aggregates,
    )


def _read_member_chunks(
    texts_df: DataFrame,
    members_df: DataFrame,
    spec: FingerprintSpec,
    materializer: Materializer,
) -> DataFrame:
    """Return ``key, leader, lanes, chunk_no, chunk`` for all members, and possibly other texts sharing a member's hash.

    Files are read in batches. Each batch broadcast-joins on only its own members' hashes, so the broadcast
    does not grow with the corpus. Files with too many members to broadcast fall back to a shuffle join.
    """
    data = (ascii_lower(F.col("text")) if spec.ignore_case else F.col("text")).cast(
        "binary"
    )
    # Sort by file so that each batch scans only its own part of the lookup table.
    lookup_df = materializer(
        members_df.select("file", "key.hash", "leader", "lanes")
        .distinct()
        .orderBy("file", "hash")
    )

    def materialize_chunks(joined_df: DataFrame) -> DataFrame:
        return materializer(
            joined_df.select(
                "key", "leader", "lanes", _explode_chunks(data, spec.chunk_bytes)
            )
        )

    def read_with_broadcast_join(file_filter: Column) -> DataFrame:
        broadcast_df = F.broadcast(
            lookup_df.filter(file_filter).drop("file").distinct()
        )
        return materialize_chunks(
            texts_df.filter(file_filter)
            .select("key", "key.hash", "text")
            .join(broadcast_df, "hash")
        )

    def read_with_shuffle_join(file_filter: Column) -> DataFrame:
        return materialize_chunks(
            texts_df.filter(file_filter).join(
                members_df.filter(file_filter).distinct(), ["file", "key"]
            )
        )

    batches, oversized_files = plan_file_batches(lookup_df, spec.broadcast_bytes)
    read_tasks = [partial(read_with_shuffle_join, F.col("file").isin(oversized_files))]
    read_tasks += [
        partial(read_with_broadcast_join, F.col("file").isin(files))
        for files in batches
    ]
    return reduce(
        DataFrame.unionByName, run_concurrently(texts_df.sparkSession, read_tasks)
    )


def _find_hash_collisions(
    texts_df: DataFrame,
    groups: DataFrame,
    spec: FingerprintSpec,
    materializer: Materializer,
) -> DataFrame:
    """Return keys whose text differs from their leader's. Large groups are salted, replicating the leader per salt."""
    n_salts = F.ceil(F.col("group_size") / DUPLICATES_PER_SALT).alias("lanes")
    members_df = groups.filter(F.col("group_size") > 1).select(
        "file", "key", "leader", n_salts
    )
    chunks_df = _read_member_chunks(texts_df, members_df, spec, materializer)

    is_leader = F.col("key") == F.col("leader")
    join_keys = ["leader", "lanes", "chunk_no"]
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)).alias("lane")
    leaders_df = (
        chunks_df.filter(is_leader)
        .dropDuplicates(join_keys)
        .select(*join_keys, F.col("chunk").alias("original"))
    )
    candidates_df = chunks_df.filter(~is_leader).withColumn(
        "lane", F.pmod(F.xxhash64("key"), "lanes")
    )
    # Omit the salt from the join keys so that the leaders reuse the partitioning from dropDuplicates.
    unsalted_df = candidates_df.filter("lanes = 1").join(
        leaders_df.filter("lanes = 1"), join_keys
    )
    salted_df = candidates_df.filter("lanes > 1").join(
        leaders_df.filter("lanes > 1").select("*", all_salts), [*join_keys, "lane"]
    )
    mismatches_df = (
        unsalted_df.unionByName(salted_df)
        .filter(F.col("chunk") != F.col("original"))
        .select("key", "leader")
        .distinct()
    )
    # Exclude texts that only share a member's hash, as they were compared with another group's leader.
    return materializer(
        mismatches_df.join(
            members_df.select("key", "leader").distinct(), ["key", "leader"]
        ).select("key")
    )


def _build_verified_groups(texts_df: DataFrame, spec: FingerprintSpec) -> DataFrame:
    """Group ``key, row, file, text`` rows by equal text, returning ``key, row, leader, group_size`` for each row."""
    verified_dfs = []
    with scratch_tables(texts_df.sparkSession, "exact-dedup") as materializer:
        groups = materialize(
            _with_representatives(_compute_fingerprints(texts_df, spec, materializer)),
            "equal-texts",
        )
        while not (
            collisions_df := _find_hash_collisions(texts_df, groups, spec, materializer)
        ).isEmpty():
            verified_dfs.append(
                materialize(
                    _with_representatives(groups.join(collisions_df, "key", "anti")),
                    "equal-texts",
                )
            )
            groups = materialize(
                _with_representatives(groups.join(collisions_df, "key", "semi")),
                "equal-texts",
            )
    return reduce(DataFrame.unionByName, verified_dfs, groups)


def _select_keyed_texts(
    docs: DataFrame, payload: Column, id_col: str, text_col: str
) -> DataFrame:
    return docs.select(
        document_key(id_col, text_col),
        payload,
        source_file_bucket(docs),
        text_or_empty(text_col).alias("text"),
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spec: FingerprintSpec = FingerprintSpec(),
) -> DataFrame:
    """Return every row with the text column dropped and ``keep_id``, ``group_size`` and ``kept`` added.

    Among equal texts of any length, the row with the largest id is kept; null ids rank lowest. Null text is
    treated as empty. Duplicate rows with the same id each count towards ``group_size`` and share the same
    ``kept`` value. Existing columns with these names are overwritten, and empty input produces empty output.
    """
    texts_df = _select_keyed_texts(
        docs, row_struct(docs, text_col, *RESULT_COLUMNS), id_col, text_col
    )
    is_kept = (F.col("key") == F.col("leader")).alias("kept")
    return _build_verified_groups(texts_df, spec).select(
        "row.*", F.col("leader.id").alias("keep_id"), "group_size", is_kept
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    spec: FingerprintSpec = FingerprintSpec(),
) -> DataFrame:
    """Return the full rows that :func:`find_exact_duplicates` marks as kept, collapsing identical rows to one."""
    texts_df = _select_keyed_texts(docs, F.lit(0).alias("row"), id_col, text_col)
    leaders_df = _build_verified_groups(texts_df, spec).filter(
        F.col("key") == F.col("leader")
    )
    return select_documents_by_key(docs, leaders_df, id_col, text_col)
