"""Word shingle sets and their b-bit MinHash signatures (Broder, 1997; Li and König, 2010)."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from meterhouse.llm.batches import Ragged, map_texts
from meterhouse.llm.words import GOLDEN_RATIO_64, hash_shingles, hash_whitespace_tokens

# Each MinHash value is reduced to one byte.
SYMBOL_BITS = 8


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts shorter than `shingle_size` words are padded to one shingle. Texts with no words produce an empty set.
    """
    words = hash_whitespace_tokens(texts)
    pad_lengths = np.where(
        words.lengths > 0, np.maximum(shingle_size - words.lengths, 0), 0
    )
    padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_lengths), 0)
    return hash_shingles(
        Ragged.of_lengths(padded, words.lengths + pad_lengths), shingle_size
    ).distinct()


def compute_signatures(shingle_sets: Ragged, num_hashes: int) -> np.ndarray:
    """Return one row of bytes per set. The fraction of matching positions in two rows estimates Jaccard similarity."""
    is_nonempty = shingle_sets.lengths > 0
    starts = shingle_sets.offsets[:-1][is_nonempty]
    shingles = shingle_sets.values.astype(np.uint32)
    min_hashes = np.zeros((num_hashes, len(shingle_sets)), np.uint64)
    for position in range(num_hashes):
        # Multiplying by an odd number permutes the 32-bit integers.
        multiplier = np.uint32(xxhash.xxh32_intdigest(b"", seed=position) | 1)
        min_hashes[position, is_nonempty] = np.minimum.reduceat(
            shingles * multiplier, starts
        )
    return np.ascontiguousarray(
        (min_hashes.T * GOLDEN_RATIO_64) >> np.uint64(64 - SYMBOL_BITS), np.uint8
    )


def minhash_sketch(text: Column | str, shingle_size: int, num_hashes: int) -> Column:
    """Return a struct with the text's `n_shingles`, a 128-bit hash of its shingle set (`set_key`) and `signature`."""

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = build_shingle_sets(texts, shingle_size)
        keys = pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        )
        signatures = pa.array(
            [row.tobytes() for row in compute_signatures(sets, num_hashes)], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [pa.array(sets.lengths), keys, signatures],
            ["n_shingles", "set_key", "signature"],
        )

    return map_texts(
        text, sketch_batch, "n_shingles bigint, set_key binary, signature binary"
    )
