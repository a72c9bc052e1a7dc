"""Text signatures for near-duplicate detection: shingle sets, MinHash half keys and parity bitmaps."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscreen.llm.batches import slice_by_bytes, split_words

SHINGLES_PER_STEP = 4096
BITMAP_BITS_PER_SHINGLE = 4
BITMAP_BITS_RANGE = (1 << 6, 1 << 16)


@dataclass(frozen=True)
class SimilaritySpec:
    """Similarity threshold and MinHash LSH settings.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Each text gets ``half_keys`` keys of ``hashes_per_half`` minhashes, and every pair of
    those forms an LSH table key. The defaults give 190 tables of 6 minhashes from 60 minhashes instead of 1,140.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3
    seed: int = 42

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two texts share no LSH table key, that is, fewer than two half keys."""
        p_match = jaccard**self.hashes_per_half
        n_keys = self.half_keys
        return (1 - p_match) ** n_keys + n_keys * p_match * (1 - p_match) ** (
            n_keys - 1
        )


def _shingle_sets(batch: pa.Array, spec: SimilaritySpec) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    multipliers = (
        np.random.default_rng(spec.seed).integers(
            0, 2**64, spec.shingle_words, np.uint64
        )
        | 1
    )
    for texts in slice_by_bytes(batch):
        words = split_words(pc.ascii_lower(texts))
        vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocabulary_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
        )
        for start, stop in pairwise(words.bounds.tolist()):
            word_hashes = vocabulary_hashes[words.codes[start:stop]]
            if start == stop:
                yield word_hashes
                continue
            shingles = np.sort(
                np.correlate(word_hashes, multipliers[: len(word_hashes)])
            )
            yield shingles[np.concatenate([[True], shingles[1:] != shingles[:-1]])]


def shingle_hashes(text: Column, spec: SimilaritySpec) -> Column:
    """Return an array column of each text's distinct shingle hashes."""

    @F.arrow_udf("array<bigint>")
    def hash_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [shingles.view(np.int64) for shingles in _shingle_sets(batch, spec)],
                pa.list_(pa.int64()),
            )

    return hash_shingles(text)


def minhash_signature(text: Column, spec: SimilaritySpec) -> Column:
    """Return a struct of the shingle set's ``size``, its 128-bit ``digest`` and its MinHash half keys (``halves``)."""
    rng = np.random.default_rng([spec.seed, 1])
    shape = (spec.half_keys, spec.hashes_per_half)
    permutations = rng.integers(0, 2**32, (*shape, 1), np.uint32) | 1
    multipliers = rng.integers(0, 2**64, shape, np.uint64) | 1

    def compute_half_keys(shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> 32).astype(np.uint32)
        minhashes = np.full(shape, 2**32 - 1, np.uint32)
        for start in range(0, len(values), SHINGLES_PER_STEP):
            np.minimum(
                minhashes,
                (permutations * values[start : start + SHINGLES_PER_STEP]).min(axis=2),
                out=minhashes,
            )
        return (minhashes * multipliers).sum(axis=1).view(np.int64)

    @F.arrow_udf("size bigint, digest binary, halves array<bigint>")
    def compute_minhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        arrow_type = pa.struct(
            [
                ("size", pa.int64()),
                ("digest", pa.binary()),
                ("halves", pa.list_(pa.int64())),
            ]
        )
        for batch in batches:
            shingle_sets = _shingle_sets(batch, spec)
            yield pa.array(
                [
                    (len(s), xxhash.xxh3_128_digest(s), compute_half_keys(s))
                    for s in shingle_sets
                ],
                arrow_type,
            )

    return compute_minhash(text)


def parity_bitmap(text: Column, spec: SimilaritySpec) -> Column:
    """Return a parity bitmap sized at a few bits per shingle, in which each shingle toggles one bit.

    The Hamming distance between two bitmaps is a lower bound on the number of differing shingles, so bitmaps can
    prune candidate pairs without false negatives (Sandes et al., "Bitmap Filter", 2017). Lengths are powers of
    two, and XORing a bitmap's two halves gives the bitmap of half the length.
    """

    def build_bitmap(shingles: np.ndarray) -> bytes:
        min_bits, max_bits = BITMAP_BITS_RANGE
        n_bits = min(
            max(1 << (BITMAP_BITS_PER_SHINGLE * len(shingles)).bit_length(), min_bits),
            max_bits,
        )
        toggle_counts = np.bincount(
            (shingles >> 16 & n_bits - 1).astype(np.intp), minlength=n_bits
        )
        return np.packbits(toggle_counts & 1).tobytes()

    @F.arrow_udf("binary")
    def compute_bitmaps(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(map(build_bitmap, _shingle_sets(batch, spec)), pa.binary())

    return compute_bitmaps(text)


def are_similar(left_text: Column, right_text: Column, spec: SimilaritySpec) -> Column:
    """Check whether two texts meet the Jaccard threshold, comparing their full word shingle sets rather than hashes."""

    def build_shingles(text: str) -> set[tuple]:
        words = text.encode().lower().split()
        return set(
            zip(
                *(
                    words[offset:]
                    for offset in range(min(spec.shingle_words, len(words)))
                )
            )
        )

    def meets_threshold(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= spec.min_percent * (
            len(left) + len(right) - overlap
        )

    @F.arrow_udf("boolean")
    def verify_pairs(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        # The join emits all pairs for a text consecutively, so its shingle set stays cached.
        get_shingles = lru_cache(maxsize=2)(build_shingles)
        for pairs in batches:
            yield pa.array(
                [
                    meets_threshold(get_shingles(a.as_py()), get_shingles(b.as_py()))
                    for a, b in zip(*pairs)
                ],
                pa.bool_(),
            )

    # Mark the UDF nondeterministic so the optimizer keeps it above the joins that pair up the texts.
    return verify_pairs.asNondeterministic()(left_text, right_text)
