"""Candidate key discovery for tables without a unique key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from meterhouse.operators.copies import prefilter_duplicate_keys
from meterhouse.operators.frequencies import count_values
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table

_STEPS_SCHEMA = {"key_fields": "int", "added_field": "string", "surplus_rows": "bigint"}


def extend_key(
    df: DataFrame, key: Sequence[str], candidates: Sequence[str]
) -> DataFrame:
    """Greedily extend `key` with the candidate column that yields the most distinct keys, until none adds any.

    Returns one row for the initial key and one per `added_field`. Ties go to the earlier candidate.
    `surplus_rows` is the row count minus the distinct key count, treating nulls as equal. Its final value counts
    the duplicates that no candidate can distinguish. Only rows with a duplicate initial key are searched.
    """
    key, candidates = list(key), list(candidates)
    variants = materialize(
        prefilter_duplicate_keys(df.select(*key, *candidates), key)
        .groupBy(*key, *candidates)
        .count()
    )
    key_counts = variants.groupBy(*key).agg(
        F.sum("count").alias("row_count"), count("*").alias("variants")
    )
    totals = key_counts.agg(
        count("*"), zeroifnull(F.sum("variants")), zeroifnull(F.sum("row_count"))
    )
    distinct_keys, max_distinct_keys, row_count = totals.first()

    steps = [(len(key), None, row_count - distinct_keys)]
    while distinct_keys < max_distinct_keys:
        string_columns = {name: col(name).cast("string") for name in candidates}
        cardinalities = dict(
            count_values(variants, string_columns, by=key)
            .groupBy("column_name")
            .count()
            .collect()
        )
        best_candidate = max(candidates, key=cardinalities.get)
        key.append(best_candidate)
        candidates.remove(best_candidate)
        distinct_keys = cardinalities[best_candidate]
        steps.append((len(key), best_candidate, row_count - distinct_keys))
    return literal_table(df.sparkSession, steps, _STEPS_SCHEMA)
