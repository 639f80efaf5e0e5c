"""Warehouse models: staged and enriched trips, the trip fact table and its dimensions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    explode,
    month,
    quarter,
    sequence,
    weekofyear,
    year,
)

from meterhouse.functions.keys import surrogate_key
from meterhouse.functions.times import date_key, is_weekend
from meterhouse.operators.joins import join_dimension
from meterhouse.schemas import (
    BATCH_SCHEMA,
    DIM_PAYMENT_SCHEMA,
    DIM_VENDOR_SCHEMA,
    MEASURE_COLUMNS,
    TRIP_SCHEMA,
    TRIP_KEY,
)
from meterhouse.sources.tables import literal_table

# All documented payment and vendor codes with their names, whether or not any trip uses them.
PAYMENT_TYPES = {
    0: "Flex Fare trip",
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
VENDORS = {
    1: "Creative Mobile Technologies, LLC",
    2: "Curb Mobility, LLC",
    6: "Myle Technologies Inc",
    7: "Helix",
}

# Days of padding in the date dimension before the first pickup and after the last.
CALENDAR_MARGIN_DAYS = 3

_STAGED_COLUMNS = (
    "trip_id",
    "vendorid AS vendor_id",
    "tpep_pickup_datetime AS pickup_datetime",
    "tpep_dropoff_datetime AS dropoff_datetime",
    "pulocationid AS pickup_location_id",
    "dolocationid AS dropoff_location_id",
    "ratecodeid AS ratecode_id",
    "payment_type",
    *MEASURE_COLUMNS,
    "pickup_date",
    "pickup_hour",
    "pickup_weekday",
    "pickup_month",
    "is_suspicious",
    *BATCH_SCHEMA,
)
_FACT_COLUMNS = (
    "trip_id",
    "vendor_id",
    "pickup_datetime",
    "dropoff_datetime",
    "pickup_date_key",
    "pickup_location_id AS pickup_zone_id",
    "dropoff_location_id AS dropoff_zone_id",
    "payment_type AS payment_type_id",
    *MEASURE_COLUMNS,
    "is_suspicious",
    *BATCH_SCHEMA,
)


def trip_id() -> Column:
    """Build a surrogate key from the trip's natural key, since providers supply no trip id."""
    return surrogate_key({name: TRIP_SCHEMA[name] for name in TRIP_KEY})


def stg_trips(staging: DataFrame) -> DataFrame:
    """Rename staging columns to their warehouse names and add `trip_id`. Rows with duplicate ids are all kept."""
    return staging.withColumn("trip_id", trip_id()).selectExpr(*_STAGED_COLUMNS)


def stg_zones(zone_lookup: DataFrame) -> DataFrame:
    """Rename zone lookup columns to their warehouse names."""
    return zone_lookup.selectExpr(
        "locationid AS location_id", "borough", "zone_name AS zone", "service_zone"
    )


def enriched_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add the pickup and dropoff borough, zone name and service zone to staged trips; null for unknown zones."""
    for role in ("pickup", "dropoff"):
        aliases = {
            f"{role}_borough": "borough",
            f"{role}_zone_name": "zone",
            f"{role}_service_zone": "service_zone",
        }
        trips = join_dimension(
            trips, f"{role}_location_id", zones, "location_id", **aliases
        )
    return trips


def fact_trips(staged_trips: DataFrame) -> DataFrame:
    """Return one fact row per staged trip, with its measures and dimension foreign keys.

    No join is needed: `dim_date` covers every pickup date, so the date key can be computed.
    """
    return staged_trips.withColumn(
        "pickup_date_key", date_key("pickup_date")
    ).selectExpr(*_FACT_COLUMNS)


def with_model_columns(staging: DataFrame) -> DataFrame:
    """Add the `stg_trips` and `fact_trips` columns to the staging table so that one scan serves all three."""
    df = staging.withColumns(
        {"trip_id": trip_id(), "pickup_date_key": date_key("pickup_date")}
    )
    for columns in (_STAGED_COLUMNS, _FACT_COLUMNS):
        df = df.selectExpr(
            "*", *(column for column in columns if column not in df.columns)
        )
    return df


def dim_date(trips: DataFrame) -> DataFrame:
    """Build a contiguous date dimension covering the pickup dates plus a margin. `week` is the ISO week."""
    start_date = date_sub(F.min("pickup_date"), CALENDAR_MARGIN_DAYS)
    end_date = date_add(F.max("pickup_date"), CALENDAR_MARGIN_DAYS)
    dates = trips.agg(sequence(start_date, end_date).alias("days")).select(
        explode("days").alias("full_date")
    )
    return dates.select(
        date_key("full_date").alias("date_key"),
        "full_date",
        year("full_date").alias("year"),
        quarter("full_date").alias("quarter"),
        month("full_date").alias("month"),
        date_format("full_date", "MMMM").alias("month_name"),
        weekofyear("full_date").alias("week"),
        dayofmonth("full_date").alias("day"),
        date_format("full_date", "EEEE").alias("day_name"),
        is_weekend("full_date").alias("is_weekend"),
    )


def dim_payment(spark: SparkSession) -> DataFrame:
    return literal_table(spark, PAYMENT_TYPES.items(), DIM_PAYMENT_SCHEMA)


def dim_vendor(spark: SparkSession) -> DataFrame:
    return literal_table(spark, VENDORS.items(), DIM_VENDOR_SCHEMA)
