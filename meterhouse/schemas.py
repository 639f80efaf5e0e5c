"""Table schemas, defined as ordered mappings from column name to Spark SQL type."""

from collections.abc import Mapping

Columns = Mapping[str, str]

BATCH_SCHEMA = {"batch_year": "int", "batch_month": "int"}

# Trip record columns, in source file order.
TRIP_SCHEMA = {
    "vendorid": "int",
    "tpep_pickup_datetime": "timestamp_ntz",
    "tpep_dropoff_datetime": "timestamp_ntz",
    "passenger_count": "double",
    "trip_distance": "double",
    "ratecodeid": "double",
    "store_and_fwd_flag": "string",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
    "airport_fee": "double",
    "cbd_congestion_fee": "double",
    "request_source": "string",
}

# Maps each trip column to its name in the source files, where five columns are mixed case.
SOURCE_COLUMN_NAMES = {name: name for name in TRIP_SCHEMA} | {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "airport_fee": "Airport_fee",
}

BRONZE_TRIP_SCHEMA = {
    SOURCE_COLUMN_NAMES[name]: sql_type for name, sql_type in TRIP_SCHEMA.items()
}
SOURCE_TRIP_SCHEMA = BRONZE_TRIP_SCHEMA | {"PULocationID": "int", "DOLocationID": "int"}

TIME_FIELDS_SCHEMA = {
    "trip_duration_minutes": "double",
    "pickup_date": "date",
    "pickup_hour": "int",
    "pickup_weekday": "int",
    "pickup_month": "int",
}

RAW_TRIPS_SCHEMA = TRIP_SCHEMA | BATCH_SCHEMA
REISSUED_TRIPS_SCHEMA = RAW_TRIPS_SCHEMA | {"issue_no": "int"}
# Issues (revisions) that replaced a month. `portion_id` is the first micro-batch of a streamed issue, otherwise null.
APPLIED_ISSUES_SCHEMA = BATCH_SCHEMA | {"issue_no": "int", "portion_id": "bigint"}
REJECTED_ISSUES_SCHEMA = BATCH_SCHEMA | {
    "issue_no": "int",
    "row_count": "bigint",
    "missing_days": "string",
}
SILVER_SCHEMA = (
    TRIP_SCHEMA | TIME_FIELDS_SCHEMA | {"is_suspicious": "boolean"} | BATCH_SCHEMA
)
QUARANTINE_SCHEMA = (
    TRIP_SCHEMA
    | TIME_FIELDS_SCHEMA
    | {"rejection_reason": "string", "pipeline_timestamp": "timestamp"}
    | BATCH_SCHEMA
)
CLEANED = SILVER_SCHEMA | QUARANTINE_SCHEMA | {"layer": "string"}
STAGING_SCHEMA = SILVER_SCHEMA

# A trip's Bronze file and 1-based row position. `file_id` is set only for ingested source files.
ORIGIN_SCHEMA = {"file_id": "bigint", "bronze_file": "string", "row_position": "bigint"}
LINEAGE_SCHEMA = (
    ORIGIN_SCHEMA
    | BATCH_SCHEMA
    | {"destination": "string", "trip_id": "string", "rejection_reason": "string"}
)

LANDING_FILES_SCHEMA = (
    {"file_id": "bigint", "file_name": "string"}
    | BATCH_SCHEMA
    | {"file_bytes": "binary"}
)
INGESTION_LOG_SCHEMA = (
    {"attempt_seq": "bigint"}
    | BATCH_SCHEMA
    | {
        "status": "string",
        "row_count": "bigint",
        "ingested_at": "string",
        "error_text": "string",
    }
)
ZONE_LOOKUP_SCHEMA = {
    "locationid": "bigint",
    "borough": "string",
    "zone_name": "string",
    "service_zone": "string",
}
ZONE_CSV_LINES_SCHEMA = {"line_no": "bigint", "line_text": "string"}

ZONES_SCHEMA = {
    "location_id": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}
DIM_PAYMENT_SCHEMA = {"payment_type_id": "bigint", "payment_type_name": "string"}
DIM_VENDOR_SCHEMA = {"vendor_id": "int", "vendor_name": "string"}
DIM_DATE_SCHEMA = {
    "date_key": "int",
    "full_date": "date",
    "year": "int",
    "quarter": "int",
    "month": "int",
    "month_name": "string",
    "week": "int",
    "day": "int",
    "day_name": "string",
    "is_weekend": "boolean",
}
PICKUP_DATES_SCHEMA = {"pickup_date": "date"} | BATCH_SCHEMA

# The individual charges that make up a trip's price.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)
MEASURE_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "trip_duration_minutes",
    *CHARGE_COLUMNS,
    "total_amount",
)
FACT_TRIPS_SCHEMA = {
    "trip_id": "string",
    "vendor_id": "int",
    "pickup_datetime": "timestamp_ntz",
    "dropoff_datetime": "timestamp_ntz",
    "pickup_date_key": "int",
    "pickup_zone_id": "bigint",
    "dropoff_zone_id": "bigint",
    "payment_type_id": "bigint",
    **dict.fromkeys(MEASURE_COLUMNS, "double"),
    "is_suspicious": "boolean",
    **BATCH_SCHEMA,
}

# Counts and sums for dashboards, pre-aggregated per batch by hour and by route.
TOTALS_SCHEMA = {
    "trips": "bigint",
    "tipped_trips": "bigint",
    "trips_with_fare": "bigint",
    "trips_with_distance": "bigint",
    "trips_with_duration": "bigint",
    "revenue": "double",
    "fares": "double",
    "tips": "double",
    "tolls": "double",
    "miles": "double",
    "minutes": "double",
}
HOURLY_TOTALS_SCHEMA = {
    "pickup_date": "date",
    "pickup_hour": "int",
    "pickup_weekday": "int",
    "pickup_month": "int",
    "is_suspicious": "boolean",
    **TOTALS_SCHEMA,
    **BATCH_SCHEMA,
}
ROUTE_TOTALS_SCHEMA = {
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "payment_type": "bigint",
    **TOTALS_SCHEMA,
    **BATCH_SCHEMA,
}

CLEANING_METRICS_SCHEMA = BATCH_SCHEMA | {
    "input_rows": "bigint",
    "valid_rows": "bigint",
    "quarantined_rows": "bigint",
    "suspicious_rows": "bigint",
    "rejected_share": "double",
    "conserved": "boolean",
}
MONTH_OUTCOMES_SCHEMA = BATCH_SCHEMA | {
    "ingest_status": "string",
    "input_rows": "bigint",
    "quarantined_rows": "bigint",
    "fact_rows": "bigint",
    "orphan_pickups": "bigint",
    "error_text": "string",
}
FILE_VALIDATION_SCHEMA = (
    {"file_id": "bigint", "file_name": "string"}
    | BATCH_SCHEMA
    | {"verdict": "string", "reason": "string"}
)
TEST_RESULTS_SCHEMA = {
    "model_name": "string",
    "column_name": "string",
    "test_kind": "string",
    "failures": "bigint",
    "status": "string",
}
# Run metadata added to every row of a monitoring table.
RUN_SCHEMA = {"run_id": "string", "finished_at": "timestamp", "run_seconds": "double"}

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_KEY = ("pulocationid", "dolocationid")
# Vendor, timestamps and route do not uniquely identify a trip, so the trip key adds three more columns.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_KEY)
TRIP_KEY = (*RIDE_KEY, "fare_amount", "trip_distance", "payment_type")

# Providers leave these five columns null for flex-fare trips, and only for those trips.
FLEX_FARE_PAYMENT = 0
FLEX_FARE_NULL_COLUMNS = (
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "congestion_surcharge",
    "airport_fee",
)


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in columns.items())
