"""Column profiling for any table. Each profile scans the table once."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
    when,
)

from meterhouse.functions.columns import concat_matching_labels
from meterhouse.operators.frequencies import count_values
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.operators.quantiles import exact_quantiles
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def preview(
    df: DataFrame, group_columns: Collection[str], order_by: str, limit: int = 10
) -> DataFrame:
    """Return the first rows per group by `order_by`, with row numbers. The other columns break ties deterministically.

    Spark keeps only `limit` rows per group in each task before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in group_columns]
    window = Window.partitionBy(*group_columns).orderBy(
        *map(asc_nulls_last, dict.fromkeys([order_by, *value_columns]))
    )
    return df.select(
        *group_columns, row_number().over(window).alias("row_no"), *value_columns
    ).where(col("row_no") <= limit)


def null_profile(
    df: DataFrame, group_columns: Collection[str], columns: Collection[str]
) -> DataFrame:
    """Return the count and share of nulls per group and column."""
    row_count = count("*")
    return (
        df.groupBy(*group_columns)
        .agg(
            row_count.alias("row_count"),
            *((row_count - count(name)).alias(name) for name in columns)
        )
        .unpivot(
            [*group_columns, "row_count"], list(columns), "column_name", "null_count"
        )
        .select(*group_columns, "column_name", "row_count", "null_count")
        .withColumn("null_share", try_divide("null_count", "row_count"))
    )


def numeric_profile(df: DataFrame, columns: Collection[str]) -> DataFrame:
    """Return the count, mean, sample standard deviation, min, max and exact quartiles of each column."""
    keys = ["column_name"]
    value = col("value")
    weight = col("occurrences")
    counts = materialize(
        count_values(df, {name: col(name).cast("double") for name in columns}).dropna()
    )
    means = counts.groupBy(*keys).agg(
        (F.sum(value * weight) / F.sum(weight)).alias("mean_value")
    )
    sum_squared_deviations = F.sum((value - col("mean_value")) ** 2 * weight)
    # Safe to broadcast: there is one mean per column, regardless of the input size.
    stats = (
        counts.join(broadcast(means), keys)
        .groupBy(*means.columns)
        .agg(
            sqrt(try_divide(sum_squared_deviations, F.sum(weight) - 1)).alias(
                "std_value"
            ),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    column_names_df = literal_table(
        df.sparkSession, zip(columns), {"column_name": "string"}
    )
    return (
        full_outer_join_all(
            keys, column_names_df, stats, exact_quantiles(counts, keys, QUARTILES)
        )
        .fillna({"value_count": 0})
        .select(
            "column_name",
            "value_count",
            "mean_value",
            "std_value",
            "min_value",
            *QUARTILES,
            "max_value"
        )
    )


def approx_quantile_profile(
    df: DataFrame,
    group_columns: Collection[str],
    columns: Collection[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Return the non-null count and approximate quantiles per group and column, omitting those with only nulls.

    The relative rank error is at most `rank_error`. Each task emits one bounded sketch per group and column,
    regardless of cardinality.
    """
    probabilities = list(quantiles.values())
    accuracy = round(1 / rank_error)
    summaries = [
        struct(
            count(name).alias("value_count"),
            percentile_approx(col(name).cast("double"), probabilities, accuracy).alias(
                "estimates"
            ),
        ).alias(name)
        for name in columns
    ]
    estimates = [
        col("summary.estimates")[index].alias(name)
        for index, name in enumerate(quantiles)
    ]
    return (
        df.groupBy(*group_columns)
        .agg(*summaries)
        .unpivot(list(group_columns), list(columns), "column_name", "summary")
        .select(*group_columns, "column_name", "summary.value_count", *estimates)
        .where("value_count > 0")
    )


def value_counts(df: DataFrame, code_columns: Collection[str]) -> DataFrame:
    """Return the row count and frequency rank of each value in `code_columns`. Null counts as a separate value."""
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), asc_nulls_last("code_value")
    )
    counts = count_values(df, code_columns).toDF(
        "column_name", "code_value", "row_count"
    )
    return counts.withColumn("frequency_rank", row_number().over(rank_window))


def null_patterns(
    df: DataFrame, columns: Collection[str], code_columns: Collection[str]
) -> DataFrame:
    """Return each observed `null_columns` pattern and the code that best matches its rows by Jaccard similarity.

    `pattern_share` is the share of the pattern's rows that have the code, and `code_share` is the share of the
    code's rows that have the pattern. When both are near 1, the nulls are a source convention rather than a defect.
    """
    with_patterns = df.withColumn(
        "null_columns", concat_matching_labels({name: isnull(name) for name in columns})
    )
    joint_count = col("occurrences")
    row_count = col("row_count")
    code_rows = col("code_rows")
    code_match = struct(
        (-joint_count / (row_count + code_rows - joint_count)).alias("misfit"),
        col("column_name").alias("code_column"),
        col("value").alias("code_value"),
        (joint_count / row_count).alias("pattern_share"),
        (joint_count / code_rows).alias("code_share"),
    )
    return (
        count_values(with_patterns, code_columns, by=["null_columns"])
        .withColumn(
            "code_rows",
            F.sum(joint_count).over(Window.partitionBy("column_name", "value")),
        )
        .where("null_columns != ''")
        .withColumn(
            "row_count",
            F.sum(joint_count).over(Window.partitionBy("null_columns", "column_name")),
        )
        .groupBy("null_columns", "row_count")
        .agg(F.min(when(isnotnull("value"), code_match)).alias("best"))
        .select("null_columns", "row_count", "best.*")
        .drop("misfit")
    )
