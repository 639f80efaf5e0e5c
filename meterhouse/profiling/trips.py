"""Data profiling for trip records."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from meterhouse.functions.columns import all_null, all_not_null
from meterhouse.functions.keys import row_hash
from meterhouse.functions.times import SECONDS_PER_HOUR, time_bucket
from meterhouse.months import batch_key
from meterhouse.profiling import columns
from meterhouse.schemas import (
    BATCH_SCHEMA,
    FLEX_FARE_NULL_COLUMNS,
    FLEX_FARE_PAYMENT,
    PICKUP,
    ROUTE_KEY,
    TRIP_SCHEMA,
    TRIP_KEY,
)
from meterhouse.sources.tables import literal_table

NUMERIC_COLUMNS = [
    name for name, dtype in TRIP_SCHEMA.items() if dtype in ("int", "bigint", "double")
]
CODE_COLUMNS = ["payment_type", "ratecodeid", "vendorid"]
AMOUNT_COLUMNS = ["trip_distance", "fare_amount", "tip_amount", "total_amount"]

# HyperLogLog sketches with 2^15 registers have a standard error of 0.6 percent.
_SKETCH_BITS = 15


def preview_trips(raw: DataFrame, limit: int = 10) -> DataFrame:
    """Return the first `limit` rows of each batch, ordered by pickup time.

    Cumulative hourly pickup counts give a cutoff time by which each batch reaches `limit` rows. Later rows
    can't be in the result, so they are filtered out at the scan and never sorted.
    """
    hourly_counts = raw.groupBy(
        *BATCH_SCHEMA, time_bucket(PICKUP, SECONDS_PER_HOUR)
    ).agg(count(PICKUP).alias("pickups"), F.max(PICKUP).alias("last_pickup"))
    running_count = F.sum("pickups").over(
        Window.partitionBy(*BATCH_SCHEMA).orderBy("last_pickup")
    )
    cutoff_time = F.min(when(col("so_far") >= limit, col("last_pickup")))
    cutoffs = (
        hourly_counts.withColumn("so_far", running_count)
        .groupBy(*BATCH_SCHEMA)
        .agg(cutoff_time.cast("string"))
        .collect()
    )

    batch_filters = []
    for year, month, cutoff in cutoffs:
        cutoff_filter = f"{PICKUP} <= TIMESTAMP_NTZ '{cutoff}'" if cutoff else "true"
        batch_filters.append(
            f"(batch_year = {year} AND batch_month = {month} AND {cutoff_filter})"
        )
    return columns.preview(
        raw.where(" OR ".join(batch_filters) or "false"), BATCH_SCHEMA, PICKUP, limit
    )


def profile_nulls(raw: DataFrame) -> DataFrame:
    """Return the count and share of nulls per trip column and batch."""
    return columns.null_profile(raw, BATCH_SCHEMA, TRIP_SCHEMA)


def profile_numeric(raw: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each numeric trip column."""
    return columns.numeric_profile(raw, NUMERIC_COLUMNS)


def approx_numeric_profile(raw: DataFrame) -> DataFrame:
    """Return the approximate quartiles and 99th percentile of the distance and monetary columns per batch."""
    return columns.approx_quantile_profile(
        raw, BATCH_SCHEMA, AMOUNT_COLUMNS, columns.QUARTILES | {"p99": 0.99}
    )


def value_counts(raw: DataFrame) -> DataFrame:
    """Return frequency tables of the payment, rate and vendor codes."""
    return columns.value_counts(raw, CODE_COLUMNS)


def null_cluster_profile(raw: DataFrame) -> DataFrame:
    """Return the payment type and vendor distributions of rows with and without a passenger count.

    `all_five_null` counts the rows that also lack the four other fields that flex fares leave null.
    """
    flags = [
        isnull("passenger_count").alias("in_null_cluster"),
        all_null(FLEX_FARE_NULL_COLUMNS).alias("all_blank"),
    ]
    keys = ["in_null_cluster", "column_name", "code_value"]
    group_share = col("row_count") / F.sum("row_count").over(
        Window.partitionBy("in_null_cluster", "column_name")
    )
    return (
        raw.unpivot(flags, ["payment_type", "vendorid"], "column_name", "code_value")
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"), count_if("all_blank").alias("all_five_null")
        )
        .select(*keys, "row_count", group_share.alias("side_share"), "all_five_null")
    )


def null_patterns(raw: DataFrame) -> DataFrame:
    """Return each combination of null trip columns with its most closely associated code."""
    return columns.null_patterns(raw, TRIP_SCHEMA, CODE_COLUMNS)


def request_source_profile(raw: DataFrame) -> DataFrame:
    """Return the row, flex fare and vendor counts and the first and last batch for each raw `request_source` value."""
    return raw.groupBy("request_source").agg(
        count("*").alias("row_count"),
        count_if(col("payment_type") == FLEX_FARE_PAYMENT).alias("flex_fare_rows"),
        count_distinct("vendorid").alias("vendor_count"),
        F.min(batch_key()).alias("first_batch"),
        F.max(batch_key()).alias("last_batch"),
    )


def approx_distinct_counts(trips: DataFrame) -> DataFrame:
    """Return the exact trip count and approximate distinct trip key and route counts, per batch and overall (`all`).

    Far fewer keys than trips suggests a duplicate load. The overall estimates merge the per-batch HyperLogLog
    sketches, so the trips are scanned once and never shuffled.
    """
    batch_sketches = trips.groupBy(*BATCH_SCHEMA).agg(
        count("*").alias("trips"),
        hll_sketch_agg(row_hash(TRIP_KEY), _SKETCH_BITS).alias("keys"),
        hll_sketch_agg(
            when(all_not_null(ROUTE_KEY), xxhash64(*ROUTE_KEY)), _SKETCH_BITS
        ).alias("routes"),
    )
    default_total = literal_table(
        trips.sparkSession, [("all", 0)], {"batch_label": "string", "trips": "bigint"}
    )
    return (
        batch_sketches.withColumn(
            "batch_label",
            explode(array(format_string("%04d-%02d", *BATCH_SCHEMA), lit("all"))),
        )
        .unionByName(default_total, allowMissingColumns=True)
        .groupBy("batch_label")
        .agg(
            F.sum("trips").alias("trips"),
            hll_sketch_estimate(hll_union_agg("keys", True)).alias(
                "distinct_trip_keys"
            ),
            hll_sketch_estimate(hll_union_agg("routes", True)).alias("distinct_routes"),
        )
    )
