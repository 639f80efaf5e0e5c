"""Trip counts for each documented dimension code, including unused codes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    lit,
    map_from_arrays,
    try_divide,
)

from meterhouse.cleaning.trips import DEFAULT_CLEANING_RULES, CleaningRules, is_valid
from meterhouse.operators.joins import join_dimension
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.warehouse.models import VENDORS


def payment_usage(dim_payment: DataFrame, trips: DataFrame) -> DataFrame:
    """Return the payment dimension with the trip count for each code."""
    counts = trips.groupBy("payment_type").count()
    return join_dimension(
        dim_payment, "payment_type_id", counts, "payment_type", trips="count"
    ).fillna({"trips": 0})


def vendor_usage(
    dim_vendor: DataFrame,
    raw_trips: DataFrame,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> DataFrame:
    """Return each documented vendor's count and share of the valid trips in each batch of `raw_trips`."""
    vendor_counts = [
        count_if(col("is_valid") & (col("vendorid") == code)) for code in VENDORS
    ]
    counts_by_vendor = map_from_arrays(lit(list(VENDORS)), array(*vendor_counts))
    return (
        raw_trips.withColumn("is_valid", is_valid(rules))
        .groupBy(*BATCH_SCHEMA)
        .agg(
            counts_by_vendor.alias("by_vendor"),
            count_if("is_valid").alias("batch_trips"),
        )
        .select("*", explode("by_vendor").alias("vendor_id", "trips"))
        .join(dim_vendor, "vendor_id")
        .select(
            *BATCH_SCHEMA,
            "vendor_id",
            "vendor_name",
            "trips",
            try_divide("trips", "batch_trips").alias("trip_share")
        )
    )
