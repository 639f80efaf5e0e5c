"""Language-agnostic text quality features that measure composition and repetition."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterhouse.llm.words import (
    dictionary_encode_tokens,
    hash_strings,
    hash_shingles,
    split_words,
)

_SENTENCE_PUNCTUATION = ".,;:?'\"-()"
_BYTE_CLASSES = {
    "lower_case_share": string.ascii_lowercase.encode(),
    "upper_case_share": string.ascii_uppercase.encode(),
    "digit_share": string.digits.encode(),
    "white_space_share": string.whitespace.encode(),
    "punctuation_share": _SENTENCE_PUNCTUATION.encode(),
    "symbol_share": string.punctuation.encode().translate(
        None, _SENTENCE_PUNCTUATION.encode()
    ),
    "non_ascii_share": bytes(range(128, 256)),
}
_SHORT_WORD_CHARS = 3
_PHRASE_WORDS = 4


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. Ratios and means of empty input are 0."""
    return (
        _compute_byte_statistics(texts)
        | _compute_word_statistics(texts)
        | _compute_line_statistics(texts)
    )


def build_feature_matrix(texts: pa.Array) -> np.ndarray:
    """Stack the output of `compute_text_statistics` into a matrix with one row per text."""
    return np.column_stack(list(compute_text_statistics(texts).values())).astype(
        np.float32
    )


def _compute_byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    counts = np.zeros((len(texts), 256))
    for row, text in zip(counts, texts, strict=True):
        row[:] = np.bincount(np.frombuffer(text.as_buffer(), np.uint8), minlength=256)
    frequencies = _safe_ratio(counts, counts.sum(axis=1, keepdims=True))
    return {
        "bytes": counts.sum(axis=1),
        "byte_entropy": -(frequencies * np.log2(frequencies + (frequencies == 0))).sum(
            axis=1
        ),
        **{
            name: frequencies[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _BYTE_CLASSES.items()
        },
    }


def _compute_word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words, vocabulary = split_words(texts)

    def mean_per_text(word_metric: np.ndarray) -> np.ndarray:
        return _safe_ratio(
            words.with_values(word_metric[words.values]).reduce(np.add), words.lengths
        )

    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    is_alphabetic = pc.utf8_is_alpha(
        pc.ascii_trim(vocabulary, _SENTENCE_PUNCTUATION)
    ).to_numpy(False)
    ngrams = hash_shingles(
        words.with_values(hash_strings(vocabulary)[words.values]), _PHRASE_WORDS
    )
    return {
        "words": words.lengths,
        "mean_word_chars": mean_per_text(word_lengths),
        "longest_word_chars": words.with_values(word_lengths[words.values]).reduce(
            np.maximum
        ),
        "alphabetic_word_share": mean_per_text(is_alphabetic),
        # Articles, prepositions and conjunctions are short in most languages, and keyword lists lack them.
        "short_word_share": mean_per_text(
            is_alphabetic & (word_lengths <= _SHORT_WORD_CHARS)
        ),
        "repeated_word_share": _safe_ratio(
            words.lengths - words.distinct().lengths, words.lengths
        ),
        "repeated_phrase_share": _safe_ratio(
            ngrams.lengths - ngrams.distinct().lengths, ngrams.lengths
        ),
    }


def _compute_line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, distinct_lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))

    def mean_per_text(line_metric: pa.Array) -> np.ndarray:
        return _safe_ratio(
            lines.with_values(line_metric.to_numpy(False)[lines.values]).reduce(np.add),
            lines.lengths,
        )

    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(distinct_lines), -1)
    return {
        "lines": lines.lengths,
        "mean_line_bytes": mean_per_text(pc.binary_length(distinct_lines)),
        "finished_line_share": mean_per_text(
            pc.is_in(last_chars, pa.array(list('.!?"。')))
        ),
        "repeated_line_share": _safe_ratio(
            lines.lengths - lines.distinct().lengths, lines.lengths
        ),
    }


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
