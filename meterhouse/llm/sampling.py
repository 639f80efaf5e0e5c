"""Size-bounded sampling for model training. Samples are deterministic and independent of partitioning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod

_NUM_HASH_BUCKETS = 1 << 53


def uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in [0, 1)."""
    return pmod(hash_col, lit(_NUM_HASH_BUCKETS)) / _NUM_HASH_BUCKETS


def bounded_sample(df: DataFrame, hash_col: Column, limit: int) -> DataFrame:
    """Sample at most `limit` rows using a 64-bit hash of each row.

    The rows are counted and prefiltered to about twice the limit, so the final task doesn't receive
    `limit` rows from every partition.
    """
    sample_key = uniform(hash_col)
    return (
        df.where(sample_key < 2 * limit / max(df.count(), 1))
        .orderBy(sample_key)
        .limit(limit)
    )
