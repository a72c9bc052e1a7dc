"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import batched, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskscreen.llm.batches import flatten_bytes, slice_by_bytes, split_words
from riskscreen.llm.frames import quoted_col, text_or_empty

ID_TYPE = np.dtype("<u4")
MEMORY_BYTES = 32 << 20
SLICE_BYTES = 8 << 20
WORDS_PER_CALL = 64
WORD_SEPARATOR = "~"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _encode(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, ID_TYPE
    )


class _CachingEncoder:
    """A tokenizer with a size-bounded word cache, since most words recur across texts."""

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._separator = _encode(self._tokenizer, WORD_SEPARATOR)
        self._memory = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def whole(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text, bypassing the word cache."""
        return [_encode(self._tokenizer, text) for text in texts.to_pylist()]

    def by_word(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text by concatenating cached per-word encodings."""
        cached_words, cached_ids = self._memory
        if cached_words.nbytes + cached_ids.nbytes > MEMORY_BYTES:
            cached_words = cached_words[:0]
            cached_ids = cached_ids[:0]
        words = split_words(texts)
        merged = pa.concat_arrays(
            [cached_words, words.vocabulary.cast(cached_words.type)]
        ).dictionary_encode()
        misses = batched(
            merged.dictionary[len(cached_words) :].to_numpy(zero_copy_only=False),
            WORDS_PER_CALL,
        )
        ids = pa.concat_arrays(
            [
                cached_ids,
                pa.array(
                    chain.from_iterable(map(self._encode_words, misses)),
                    cached_ids.type,
                ),
            ]
        )
        self._memory = merged.dictionary, ids

        data, word_offsets = flatten_bytes(
            ids.take(merged.indices[len(cached_words) :]).take(words.codes)
        )
        return [
            data[start:stop].view(ID_TYPE)
            for start, stop in pairwise(word_offsets[words.bounds])
        ]

    def _encode_words(self, words: tuple[str, ...]) -> list[bytes]:
        """Encode separator-delimited words in one call, falling back to one call per word if any contains the separator."""
        if len(self._separator) == 1:
            ids = _encode(self._tokenizer, f" {WORD_SEPARATOR} ".join([*words, ""]))
            ends = (
                ID_TYPE.itemsize * np.flatnonzero(ids == self._separator[0])
            ).tolist()
            if len(ends) == len(words):
                data, itemsize = ids.tobytes(), ID_TYPE.itemsize
                return [
                    data[prev_end + itemsize : end]
                    for prev_end, end in pairwise([-itemsize, *ends])
                ]
        return [_encode(self._tokenizer, word).tobytes() for word in words]


def tokenize_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    eos_token_id: int,
    by_word: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``eos_token_id`` and return chunks as ``<id_col>, piece, start, length, ids``.

    Only documents longer than ``max_tokens`` are split, into full chunks plus any remainder. ``start`` is the
    chunk's token offset within the document, and ``ids`` holds little-endian unsigned 32-bit integers.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the submitting machine. Set ``by_word`` if the tokenizer
    drops whitespace and never merges across it: this produces the same ids several times faster.

    A null or empty text yields one chunk containing only ``eos_token_id``. Each row is a separate document, even
    if it is a duplicate or its id is null. Other columns are ignored, and empty input returns no rows.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Python worker keeps its copy of a broadcast between tasks, so storing the encoder there preserves its cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = _CachingEncoder(
                tokenizer_bc.value["definition"]
            )
        encoder = tokenizer_bc.value["encoder"]
        eos = np.array([eos_token_id], ID_TYPE)
        for batch in batches:
            row_offset = 0
            for texts in slice_by_bytes(batch["text"], SLICE_BYTES):
                encoded = encoder.by_word(texts) if by_word else encoder.whole(texts)
                row_indices, chunk_indices, chunks = [], [], []
                for row_idx, ids in enumerate(
                    (np.concatenate([ids, eos]) for ids in encoded), row_offset
                ):
                    for chunk_idx, start in enumerate(range(0, len(ids), max_tokens)):
                        row_indices.append(row_idx)
                        chunk_indices.append(chunk_idx)
                        chunks.append(ids[start : start + max_tokens].tobytes())
                row_offset += len(texts)
                columns = [
                    batch["id"].take(row_indices),
                    pa.array(chunk_indices, pa.int32()),
                    pa.array(chunks, pa.binary()),
                ]
                yield pa.record_batch(columns, ["id", "piece", "ids"])
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        quoted_col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    return texts.mapInArrow(
        tokenize_batches, f"id {dict(texts.dtypes)['id']}, piece int, ids binary"
    ).select(
        F.col("id").alias(id_col),
        "piece",
        (F.col("piece").cast("bigint") * max_tokens).alias("start"),
        (F.octet_length("ids") / ID_TYPE.itemsize).cast("bigint").alias("length"),
        "ids",
    )
