"""Dataset decomposition (Pouransari et al., 2024): split documents into sequences with power-of-two lengths.

A 5,000-token document becomes sequences of 4096, 512, 256, 128 and 8 tokens. Sequences of the same length form a
bucket from which training batches are drawn, so no padding is needed and no sequence crosses a document boundary.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, floor, spark_partition_id

from meterhouse.llm.batches import Ragged, iter_chunk_slices
from meterhouse.llm.documents import select_keyed_text
from meterhouse.llm.tokenizing import TOKEN_DTYPE, Encoder, Vocabulary
from meterhouse.sources.scratch import materialize

MAX_SEQUENCE_LENGTH = 4096

_SEGMENT_SCHEMA = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, rank bigint, ids binary"


def pack_sequences(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each document and split it into as few power-of-two sequences as possible, longest first.

    Each sequence has a `doc_id`, the document's token count `doc_tokens`, a `start` offset, a `length`, and token `ids`
    as little-endian unsigned 32-bit integers. `sequence_id` is contiguous from 0, starting with the longest bucket.
    `batch` indexes groups of `max_length` tokens within a bucket; only the bucket's last batch may be incomplete.

    A null or empty text yields only the end token, and texts are never truncated. Every row is packed, including
    duplicates and rows with null ids. Empty input gives empty output. Only counts are shuffled, never tokens, as long
    as Spark broadcasts the offsets table (about a dozen rows per task).
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("The longest sequence must have a power of two of tokens")
    texts = select_keyed_text(documents).select("doc_id", "text")
    segments = texts.mapInArrow(
        partial(_segment_documents, vocabulary, max_length), _SEGMENT_SCHEMA
    )
    # Materialize the ranks before counting so that task retries can't change them.
    segments = materialize(segments.withColumn("shard", spark_partition_id()))
    index_in_bucket = col("shard_start") + col("rank")
    return segments.join(
        materialize(_compute_shard_offsets(segments)), ["length", "shard"]
    ).select(
        (col("bucket_start") + index_in_bucket).alias("sequence_id"),
        floor(index_in_bucket * col("length") / max_length).alias("batch"),
        "doc_id",
        "doc_tokens",
        "start",
        "length",
        "ids",
    )


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the output of `pack_sequences` to a new Parquet directory, partitioned by length."""
    sequences.write.partitionBy("length").parquet(path)


def decompose_lengths(totals: np.ndarray, max_length: int) -> Ragged:
    """Split each total into as many `max_length` segments as fit, then split the remainder into powers of two."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = totals[:, None] // powers
    counts[:, 1:] %= 2
    return Ragged.of_lengths(
        np.repeat(np.tile(powers, len(totals)), counts.ravel()), counts.sum(axis=1)
    )


def _segment_documents(
    vocabulary: Vocabulary, max_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the segments of one partition's documents. `rank` counts its earlier segments of the same length."""
    encoder = Encoder(vocabulary)
    bucket_counts = dict.fromkeys(
        (1 << bit for bit in range(max_length.bit_length())), 0
    )
    for rows in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        tokens = encoder.encode(rows["text"])
        segments = decompose_lengths(tokens.lengths, max_length)
        doc_indices = np.repeat(np.arange(len(rows)), segments.lengths)
        offsets = Ragged.of_lengths(tokens.values, segments.values).offsets
        ranks = np.zeros(len(doc_indices), np.int64)
        for length, first_rank in bucket_counts.items():
            in_bucket = segments.values == length
            bucket_counts[length] += in_bucket.sum()
            ranks[in_bucket] = np.arange(first_rank, bucket_counts[length])
        buffers = [
            None,
            pa.py_buffer((offsets * TOKEN_DTYPE.itemsize).astype(np.int32)),
            pa.py_buffer(tokens.values),
        ]
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(doc_indices),
                "doc_tokens": tokens.lengths[doc_indices],
                "start": offsets[:-1] - tokens.offsets[doc_indices],
                "length": segments.values,
                "rank": ranks,
                "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
            }
        )


def _compute_shard_offsets(segments: DataFrame) -> DataFrame:
    """Compute, per length and shard, the bucket's global offset (longest first) and the shard's offset within it."""
    counts = segments.groupBy("length", "shard").count()
    count = col("count")
    shards = counts.withColumn(
        "shard_start",
        F.sum(count).over(Window.partitionBy("length").orderBy("shard")) - count,
    )
    # The unpartitioned window is safe because there is only one row per power of two.
    buckets = counts.groupBy("length").agg(F.sum(count).alias("count"))
    buckets = buckets.withColumn(
        "bucket_start", F.sum(count).over(Window.orderBy(desc("length"))) - count
    )
    return shards.drop("count").join(broadcast(buckets.drop("count")), "length")
