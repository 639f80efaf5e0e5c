"""Stratified sampling with exact sizes, based on Meng, "Scalable Simple Random Sampling" (ICML 2013)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    shiftrightunsigned,
    sqrt,
    xxhash64,
)

from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import materialize

# Uniquely identifies a row in a Parquet scan, even among exact duplicates, regardless of input splits.
FILE_POSITION = ("_metadata.file_name", "_metadata.row_index")


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    fraction: float,
    seed: int,
    id_columns: Sequence[str] = FILE_POSITION,
) -> DataFrame:
    """Uniformly sample `fraction` of the rows in each stratum (rounded, with a minimum of one row).

    Each row gets a random key by hashing the seed with its `id_columns`, and the lowest keys per stratum are selected.
    Rows far below or above the expected threshold are accepted or rejected without a shuffle. Only the waitlisted
    rows, on the order of the square root of the sample size, are shuffled and ranked.
    """
    if not 0 < fraction <= 1:
        raise ValueError(
            f"The fraction must be above 0 and at most 1, not {fraction!r}"
        )
    quotas = df.groupBy(*strata).agg(
        count("*").alias("stratum_rows"),
        greatest(F.round(count("*") * fraction), lit(1)).cast("bigint").alias("quota"),
    )
    random_key = shiftrightunsigned(
        xxhash64(lit(seed).cast("bigint"), *strata, *id_columns), 11
    ) / float(2**53)
    keyed = null_safe_join(
        df.withColumn("draw", random_key), materialize(quotas), strata
    )

    # The actual rank deviates from the expected rank by this margin in fewer than 1 in 10^13 strata.
    expected_rank = col("draw") * col("stratum_rows")
    quota = col("quota")
    margin = sqrt(quota) * 8 + 60
    prefiltered = keyed.where(expected_rank < quota + margin)
    candidates = materialize(
        prefiltered.withColumn("is_certain", expected_rank < quota - margin)
    )

    accepted_counts = candidates.groupBy(*strata).agg(
        count_if("is_certain").alias("places_taken")
    )
    rank = col("places_taken") + row_number().over(
        Window.partitionBy(*strata).orderBy("draw")
    )
    waitlist = null_safe_join(
        candidates.where("NOT is_certain"), accepted_counts, strata
    ).withColumn("place", rank)
    accepted = candidates.where("is_certain")
    accepted_from_waitlist = waitlist.where("place <= quota")
    return accepted.select(*df.columns).union(
        accepted_from_waitlist.select(*df.columns)
    )
