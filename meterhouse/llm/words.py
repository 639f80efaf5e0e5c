"""Vectorised word splitting, hashing and shingling. Per-word operations run once per distinct word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from meterhouse.llm.batches import Ragged

# 2^64 divided by the golden ratio, the usual multiplier for multiplicative hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def dictionary_encode_tokens(token_lists: pa.ListArray) -> tuple[Ragged, pa.Array]:
    """Dictionary-encode the non-empty tokens in each list, returning the indices and the vocabulary."""
    tokens = token_lists.flatten()
    encoded = tokens.dictionary_encode()
    token_indices = Ragged.of_lengths(
        encoded.indices.to_numpy(), token_lists.value_lengths().to_numpy()
    )
    return (
        token_indices.where(pc.binary_length(tokens).to_numpy() > 0),
        encoded.dictionary,
    )


def split_words(texts: pa.Array) -> tuple[Ragged, pa.Array]:
    """Split each text on ASCII whitespace, returning the word indices and the vocabulary."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.cast(pa.binary()).to_numpy(False)),
        np.uint64,
    )


def hash_whitespace_tokens(texts: pa.Array) -> Ragged:
    """Hash whitespace-delimited tokens after lowercasing ASCII letters."""
    word_indices, vocabulary = split_words(pc.ascii_lower(texts))
    return word_indices.with_values(hash_strings(vocabulary)[word_indices.values])


def hash_alphanumeric_tokens(texts: pa.Array) -> Ragged:
    """Hash lowercased Unicode alphanumeric tokens, ignoring punctuation."""
    word_indices, vocabulary = split_words(texts)
    token_indices, tokens = dictionary_encode_tokens(
        pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM\pN]+")
    )
    return word_indices.expand(
        token_indices.with_values(hash_strings(tokens)[token_indices.values])
    )


def hash_shingles(word_hashes: Ragged, shingle_size: int) -> Ragged:
    """Return a 64-bit hash for each shingle of `shingle_size` words, in order. Shorter rows have no shingles."""
    num_windows = max(len(word_hashes.values) - shingle_size + 1, 0)
    hashes = np.zeros(num_windows, np.uint64)
    for offset in range(shingle_size):
        hashes += word_hashes.values[offset : offset + num_windows]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    starts = Ragged.ranges(
        word_hashes.offsets[:-1], np.maximum(word_hashes.lengths - shingle_size + 1, 0)
    )
    return starts.with_values(hashes[starts.values])
