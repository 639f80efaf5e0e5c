"""Language identification: a recurrent network predicts per-byte probabilities, which are averaged per document.

Texts of any length are processed in full, as consecutive windows of the size used in training. This bounds memory
usage and allows hundreds of windows to be processed in one batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    length,
    lit,
    pmod,
    substring,
    xxhash64,
)

from meterhouse.llm.batches import Ragged, map_texts
from meterhouse.llm.documents import sanitize_text
from meterhouse.llm.gru import PAD_TOKEN_ID, Network, TrainingConfig, train
from meterhouse.llm.sampling import uniform
from meterhouse.sources.scratch import IntermediateTables

UNDETERMINED_LANGUAGE = "und"
WINDOW_BYTES = 128
# Limits the training sample to 5 MB.
MAX_WINDOWS = 20_000

_LETTER_PATTERN = r"\p{L}"
_WINDOWS_PER_DOCUMENT = 8
# Windows per batch, chosen so that their hidden states fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageModel:
    """A language identification network and its class labels."""

    languages: tuple[str, ...]
    network: Network

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over all its bytes."""
        windows = split_into_windows(texts)
        sums = np.hstack(
            [
                np.zeros((len(self.languages), 0)),
                *(probs.sum(axis=1) for probs in self._label(windows)),
            ]
        )
        totals = np.column_stack(
            [
                windows.with_values(language_sums).reduce(np.add)
                for language_sums in sums
            ]
        )
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)

    def label_bytes(self, texts: pa.Array) -> Ragged:
        """Return the index of the most likely language for each byte of each text."""
        windows = split_into_windows(texts)
        labels = np.vstack(
            [
                windows.values[:0],
                *(probs.argmax(axis=0).T for probs in self._label(windows)),
            ]
        )
        return Ragged.of_lengths(
            labels[windows.values != PAD_TOKEN_ID], pc.binary_length(texts).to_numpy()
        )

    def _label(self, windows: Ragged) -> Iterator[np.ndarray]:
        for start in range(0, len(windows.values), _INFERENCE_BATCH_SIZE):
            yield self.network.label(
                windows.values[start : start + _INFERENCE_BATCH_SIZE].T
            )


def split_into_windows(texts: pa.Array) -> Ragged:
    """Split each text into rows of `WINDOW_BYTES` byte tokens, padding the last row."""
    counts = -(-pc.binary_length(texts).to_numpy() // WINDOW_BYTES)
    windows = Ragged.of_lengths(
        np.full((counts.sum(), WINDOW_BYTES), PAD_TOKEN_ID, np.int16), counts
    )
    for text_windows, text in zip(windows, texts, strict=True):
        text_bytes = np.frombuffer(text.as_buffer(), np.uint8)
        text_windows.ravel()[: len(text_bytes)] = text_bytes
    return windows


def fit_language_model(
    documents: DataFrame,
    max_windows: int = MAX_WINDOWS,
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model to predict `lang` from `text` on at most `max_windows` windows, roughly balanced by language.

    Windows are sampled from any offset in a text and deduplicated. Rows with no language or no letters are skipped.
    If there are no training examples, the model's only language is `und`.
    """
    examples = _sample_windows(documents, max_windows)
    if not len(examples):
        return LanguageModel(
            (UNDETERMINED_LANGUAGE,),
            Network.random(training.hidden, 1, np.random.default_rng(training.seed)),
        )
    languages, targets = np.unique(examples["lang"].to_numpy(), return_inverse=True)
    token_ids = split_into_windows(examples["window"].combine_chunks()).values.T
    return LanguageModel(
        tuple(languages), train(token_ids, targets, len(languages), training)
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return a struct with the text's most likely `language` and its mean probability as `score`.

    Null texts and texts without letters return `und` with a score of 0. Ties are broken alphabetically.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        probs = model.pool(texts)
        has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
        language = pc.if_else(
            has_letter,
            pa.array(model.languages).take(probs.argmax(axis=1)),
            UNDETERMINED_LANGUAGE,
        )
        score = pc.if_else(
            pc.equal(language, UNDETERMINED_LANGUAGE), 0.0, pa.array(probs.max(axis=1))
        )
        return pa.StructArray.from_arrays([language, score], ["language", "score"])

    return map_texts(text, predict_batch, "language string, score double")


def language_spans(model: LanguageModel, text: Column | str = "text") -> Column:
    """Return the contiguous spans of a text with the same predicted `language`, as `start` and `length` in bytes.

    The spans cover the text without gaps. Null and empty texts have no spans.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        labels = model.label_bytes(texts)
        is_start = np.diff(labels.values, prepend=-1, append=-1) != 0
        is_start[labels.offsets] = True
        spans = labels.where(is_start[:-1])
        boundaries = np.flatnonzero(is_start)
        starts = boundaries[:-1] - np.repeat(labels.offsets[:-1], spans.lengths)
        fields = [
            pa.array(model.languages).take(spans.values),
            pa.array(starts),
            pa.array(np.diff(boundaries)),
        ]
        structs = pa.StructArray.from_arrays(fields, ["language", "start", "length"])
        return pa.ListArray.from_arrays(spans.offsets.astype(np.int32), structs)

    return map_texts(
        text, find_spans, "array<struct<language string, start bigint, length bigint>>"
    )


def _sample_windows(documents: DataFrame, max_windows: int) -> pa.Table:
    labelled = documents.select(col("lang").cast("string"), "text").where(
        "lang IS NOT NULL"
    )
    with IntermediateTables() as tables:
        lang_counts = tables.store("sizes", labelled.groupBy("lang").count())
        target_docs_per_lang = (
            max_windows / _WINDOWS_PER_DOCUMENT / max(lang_counts.count(), 1)
        )
        is_sampled = uniform(xxhash64("text")) < target_docs_per_lang / col("count")
        sampled = labelled.join(lang_counts, "lang").where(
            is_sampled & sanitize_text("text").rlike(_LETTER_PATTERN)
        )

        text_bytes = col("text").cast("binary")
        max_offset = greatest(length(text_bytes) - WINDOW_BYTES, lit(0))
        start = 1 + pmod(xxhash64("salt", "turn"), max_offset + 1).cast("int")
        windows = (
            sampled.withColumn("salt", xxhash64("text"))
            .withColumn("turn", explode(lit(list(range(_WINDOWS_PER_DOCUMENT)))))
            .select("lang", substring(text_bytes, start, WINDOW_BYTES).alias("window"))
        )
        return (
            windows.distinct()
            .orderBy(xxhash64("lang", "window"))
            .limit(max_windows)
            .toArrow()
        )
