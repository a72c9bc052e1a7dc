"""Language identification with a byte-level convolutional network.

The network is trained on a bounded sample of labelled excerpts. Inference covers every byte of every text,
using fixed-length windows that tasks process in batches, and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscreen.llm import byte_network
from riskscreen.llm.batches import flatten_bytes, sizes_to_offsets, slice_by_bytes
from riskscreen.llm.byte_network import (
    BATCH_WINDOWS,
    MAX_FILTER_WIDTH,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    softmax,
)
from riskscreen.llm.frames import quoted_col, text_or_empty
from riskscreen.operators.relational import collect_small, create_local_df

UNDETERMINED = "und"
MIN_CONFIDENCE = 0.5
LETTER = r"\p{L}"
# Adjacent windows overlap just enough for the widest filter to cover every position.
WINDOW_STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1


@dataclass(frozen=True)
class LanguageTrainingSpec:
    """Training settings. At most ``max_rows`` documents are sampled, with one excerpt of ``excerpt_chars`` from each.

    The sample is stratified equally by language. Row selection and excerpt offsets are determined by the row
    content and ``seed``. Increase ``steps`` and ``filters_per_width`` when training on dozens of languages.
    """

    max_rows: int = 20_000
    excerpt_chars: int = 512
    steps: int = 800
    filters_per_width: int = byte_network.FILTERS_PER_WIDTH
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its language labels. Both are unset if there was no training data."""

    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's language, score and confidence from its window probabilities, weighted by byte length.

        The score is the mean probability of the top language. The confidence is the mean of each window's highest
        probability, so it stays high for a text that switches between known languages.
        """
        languages, (scores, confidences) = np.full(
            len(texts), UNDETERMINED, object
        ), np.zeros((2, len(texts)))
        valid_indices = np.flatnonzero(
            [any(map(str.isalpha, text)) for text in texts.to_pylist()]
        )
        if not self.languages or not len(valid_indices):
            return languages, scores, confidences

        data, offsets = flatten_bytes(texts)
        n_windows = -(-np.diff(offsets)[valid_indices] // WINDOW_STRIDE)
        first_windows = sizes_to_offsets(n_windows)[:-1]
        text_ids = np.repeat(valid_indices, n_windows)
        starts = offsets[text_ids] + WINDOW_STRIDE * (
            np.arange(len(text_ids)) - np.repeat(first_windows, n_windows)
        )
        lengths = np.minimum(offsets[text_ids + 1] - starts, WINDOW_BYTES)
        batches = (
            slice(i, i + BATCH_WINDOWS) for i in range(0, len(starts), BATCH_WINDOWS)
        )
        logits = np.vstack(
            [
                self.network.logits(
                    extract_windows(data, starts[batch], lengths[batch])
                )
                for batch in batches
            ]
        )

        weighted_probs = softmax(logits) * lengths[:, None]
        n_bytes = np.add.reduceat(lengths, first_windows)
        mean_probs = np.add.reduceat(weighted_probs, first_windows) / n_bytes[:, None]
        languages[valid_indices] = np.array(self.languages, object)[
            mean_probs.argmax(axis=1)
        ]
        scores[valid_indices] = mean_probs.max(axis=1)
        confidences[valid_indices] = (
            np.add.reduceat(weighted_probs.max(axis=1), first_windows) / n_bytes
        )
        return languages, scores, confidences

    def prediction(self, text_col: str) -> Column:
        """Return a ``(lang_pred, score, confidence)`` struct column for ``text_col``."""

        @F.arrow_udf("lang_pred string, score double, confidence double")
        def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                languages, *metrics = map(
                    np.concatenate, zip(*map(self.predict, slice_by_bytes(batch)))
                )
                fields = [pa.array(languages, pa.string()), *metrics]
                yield pa.StructArray.from_arrays(
                    fields, ["lang_pred", "score", "confidence"]
                )

        return predict_language(text_or_empty(text_col))


def _sample_excerpts(labelled_df: DataFrame, spec: LanguageTrainingSpec) -> pa.Table:
    """Collect a bounded training sample from ``id, text, lang`` rows, ordered deterministically by content."""
    counts = collect_small(labelled_df.groupBy("lang").count())
    rates = (
        {"lang": lang, "rate": spec.max_rows / len(counts) / n_rows}
        for lang, n_rows in counts
    )
    with_rate_df = labelled_df.join(
        F.broadcast(
            create_local_df(labelled_df.sparkSession, rates, "lang string, rate double")
        ),
        "lang",
    )

    row_hash = F.xxhash64(F.lit(spec.seed), "id", "text")
    start = F.pmod(
        row_hash, F.greatest(F.length("text") - spec.excerpt_chars, F.lit(0)) + 1
    ).cast("int")
    sampled_df = with_rate_df.withColumn(
        "draw", (row_hash / 2.0**64 + 0.5) / F.col("rate")
    ).filter(F.col("draw") <= 1)
    excerpts_df = sampled_df.select(
        "draw",
        "lang",
        F.substring("text", start + 1, spec.excerpt_chars).alias("excerpt"),
    )
    valid_df = excerpts_df.filter(F.col("excerpt").rlike(LETTER)).distinct()
    return valid_df.orderBy("draw", "lang", "excerpt").limit(spec.max_rows).toArrow()


def fit_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    spec: LanguageTrainingSpec = LanguageTrainingSpec(),
) -> LanguageModel:
    """Train a model on labelled rows whose text contains letters. Ids are used only for sampling."""
    label = quoted_col(lang_col).cast("string").alias("lang")
    labelled_df = docs.select(
        quoted_col(id_col).alias("id"), quoted_col(text_col).alias("text"), label
    )
    sample = _sample_excerpts(labelled_df.filter(F.col("lang").isNotNull()), spec)
    if not sample.num_rows:
        return LanguageModel()
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    texts = sample["excerpt"].cast(pa.binary()).to_pylist()
    network = byte_network.train(
        texts, labels, spec.steps, spec.filters_per_width, spec.seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the dominant language ``lang_pred`` and its mean probability ``score``, based only on each row's full text.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. All rows, including duplicates, are preserved, and existing
    ``lang_pred`` and ``score`` columns are overwritten. Empty input produces empty output.
    """
    predicted_df = docs.withColumn("lang_pred", model.prediction(text_col))
    return predicted_df.withColumns(
        {"lang_pred": F.col("lang_pred.lang_pred"), "score": F.col("lang_pred.score")}
    )


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return the rows whose mean per-window language confidence exceeds ``min_confidence``, unchanged.

    Texts that mix known languages are kept. Null texts, texts without letters and low-confidence texts, such as
    those in unknown scripts, are dropped. With fewer than three languages the top probability is always at least
    0.5, so ``min_confidence`` must be higher than that to reject any text containing letters.
    """
    if not model.languages:
        return docs.filter(quoted_col(text_col).rlike(LETTER))
    prediction = model.prediction(text_col)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["confidence"] > min_confidence)
    )
