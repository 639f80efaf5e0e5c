"""An exact containment join between token sets and templates, using built-in Spark functions.

Uses prefix, length and positional filtering (Xiao, Wang, Lin and Yu, 2008). With all sets in the same order, rarest
token first, a set that meets the threshold must contain a token from the template's prefix, so only prefix tokens
are joined.
"""

import json
import math
from collections.abc import Iterable, Sequence, Set
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    broadcast,
    col,
    explode,
    expr,
    from_json,
    inline,
    least,
    lit,
    posexplode_outer,
    size,
    sort_array,
    transform,
)

from meterhouse.schemas import Columns, to_ddl

_PREFIX_INDEX_SCHEMA = {
    "token": "int",
    "template": "int",
    "template_rest": "int",
    "template_tokens": "array<int>",
    "needed": "int",
}


def containment_join(
    sets_df: DataFrame, templates: Sequence[Set[int]], threshold: Fraction
) -> DataFrame:
    """Join each row to every `template` (by index) whose containment in the row's `tokens` is at least `threshold`.

    Tokens must be unique within a set and be zero-based IDs in the template vocabulary. Out-of-vocabulary tokens can't
    contribute to any overlap and must be removed beforehand. The result replaces `tokens` with the `containment` score
    and the ranks of the `shared` tokens. Collected and broadcast data is no larger than the templates themselves.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold is a share above 0")
    token_ranks = _rank_tokens_by_frequency(
        sets_df,
        vocabulary_size=1
        + max((max(tokens) for tokens in templates if tokens), default=0),
    )
    prefix_index = []
    for template_id, tokens in enumerate(templates):
        sorted_ranks, min_overlap = sorted(
            token_ranks[token] for token in tokens
        ), math.ceil(len(tokens) * threshold)
        for position, token in enumerate(
            sorted_ranks[: len(sorted_ranks) - min_overlap + 1]
        ):
            prefix_index.append(
                (
                    token,
                    template_id,
                    len(sorted_ranks) - position,
                    sorted_ranks,
                    min_overlap,
                )
            )
    global_min_overlap = min(
        (min_overlap for *_, min_overlap in prefix_index), default=1
    )

    set_size = size("tokens")
    rank_lookup = expr(f"array({', '.join(map(str, token_ranks))})")
    sorted_sets_df = sets_df.where(set_size >= global_min_overlap).withColumn(
        "tokens", sort_array(transform("tokens", lambda token: rank_lookup[token]))
    )
    prefix = F.slice("tokens", 1, set_size - global_min_overlap + 1)
    candidates_df = (
        sorted_sets_df.select("*", posexplode_outer(prefix).alias("position", "token"))
        .join(
            broadcast_literal_table(
                sets_df.sparkSession, prefix_index, _PREFIX_INDEX_SCHEMA
            ),
            "token",
        )
        .where(set_size >= col("needed"))
        .where(least(set_size - col("position"), "template_rest") >= col("needed"))
    )
    # A pair can match on several prefix tokens. Deduplicate by keeping only the match on its first shared token.
    verified_df = candidates_df.withColumn(
        "shared", array_intersect("tokens", "template_tokens")
    ).where("size(shared) >= needed AND get(shared, 0) = token")
    containment = size("shared") / size("template_tokens")
    return verified_df.select(
        *sets_df.drop("tokens").columns,
        "template",
        containment.alias("containment"),
        "shared",
    )


def broadcast_literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: Columns
) -> DataFrame:
    """Build a broadcast DataFrame from in-memory rows, encoded as a single SQL literal."""
    records_json = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    parsed = from_json(lit(records_json), f"array<struct<{to_ddl(schema)}>>")
    return broadcast(spark.range(1, numPartitions=1).select(inline(parsed)))


def _rank_tokens_by_frequency(sets_df: DataFrame, vocabulary_size: int) -> list[int]:
    """Rank each token by the number of sets containing it, rarest first, breaking ties by token ID."""
    counts = dict(
        sets_df.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    tokens_by_frequency = sorted(
        range(vocabulary_size), key=lambda token: counts.get(token, 0)
    )
    return sorted(range(vocabulary_size), key=tokens_by_frequency.__getitem__)
