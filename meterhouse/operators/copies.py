"""Duplicate key detection for data where nearly all keys are unique but a few may be heavily skewed."""

from collections.abc import Collection, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    count,
    lit,
    map_from_arrays,
    try_element_at,
)

from meterhouse.functions.keys import row_hash
from meterhouse.months import Month, batch_key
from meterhouse.operators.bloom import filter_possible_matches
from meterhouse.sources.scratch import materialize

_BITS_PER_MASK = 63


def find_duplicate_keys(
    df: DataFrame, keys: Collection[str], months: Sequence[Month]
) -> DataFrame:
    """Return each duplicate key with its row count (`copies`), distinct batch count (`batches`) and `first_batch`.

    `months` must include every batch in `df`. A regular distinct count would shuffle all rows a second time; a
    bitmask with one bit per month needs only one aggregation. Rows with unique keys are filtered out first, since
    a task would otherwise hold one aggregation group per row.
    """
    batch_count = sum(
        map(_count_distinct_batches, batched(months, _BITS_PER_MASK)), lit(0)
    )
    key_counts = (
        prefilter_duplicate_keys(df, keys)
        .groupBy(*keys)
        .agg(
            count("*").alias("copies"),
            batch_count.cast("bigint").alias("batches"),
            F.min(batch_key()).alias("first_batch"),
        )
    )
    return key_counts.where("copies > 1")


def _count_distinct_batches(months: Sequence[Month]) -> Column:
    bit_by_month = map_from_arrays(
        lit([month.key for month in months]), lit([1 << n for n in range(len(months))])
    )
    return bit_count(
        bit_or(coalesce(try_element_at(bit_by_month, batch_key()), lit(0)))
    )


def prefilter_duplicate_keys(df: DataFrame, keys: Collection[str]) -> DataFrame:
    """Drop rows whose key is definitely unique, shuffling only their key hashes.

    All rows with duplicate keys are retained, along with rare false positives from hash collisions. When there are
    too many duplicate hashes to broadcast, a Bloom filter keeps most other rows out of the join's shuffle.
    """
    hashed_df = df.withColumn("_key_hash", row_hash(keys))
    duplicate_hashes = materialize(
        hashed_df.groupBy("_key_hash").count().where("count > 1").drop("count")
    )
    return (
        filter_possible_matches(hashed_df, duplicate_hashes, ["_key_hash"])
        .join(duplicate_hashes, "_key_hash", "left_semi")
        .drop("_key_hash")
    )
