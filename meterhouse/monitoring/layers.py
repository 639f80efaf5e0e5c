"""Control totals that verify no trips were lost, duplicated or modified between layers."""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, equal_null, lit

from meterhouse.months import Month, count_by_month
from meterhouse.operators.joins import full_outer_join_all
from meterhouse.operators.row_diff import content_digest
from meterhouse.schemas import (
    BATCH_SCHEMA,
    DROPOFF,
    MEASURE_COLUMNS,
    PICKUP,
    STAGING_SCHEMA,
    TRIP_SCHEMA,
)
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.tables import literal_table

# Maps renamed fact table columns back to their staging names.
_STAGING_COLUMN_MAPPING = {
    "vendor_id": "vendorid",
    "pickup_datetime": PICKUP,
    "dropoff_datetime": DROPOFF,
    "pickup_zone_id": "pulocationid",
    "dropoff_zone_id": "dolocationid",
    "payment_type_id": "payment_type",
}


def count_rows_by_layer(lake: Lakehouse) -> DataFrame:
    """Return monthly row counts for each layer downstream of Bronze, plus revenue from the fact table."""
    layer_tables = {
        "silver_rows": lake.silver,
        "quarantine_rows": lake.quarantine,
        "staging_rows": lake.staging,
    }
    facts_by_month = lake.fact_trips.read().groupBy(*BATCH_SCHEMA)
    monthly_totals = full_outer_join_all(
        BATCH_SCHEMA,
        literal_table(lake.spark, lake.bronze.months(), BATCH_SCHEMA),
        *(
            count_by_month(table.read(), count_col)
            for count_col, table in layer_tables.items()
        ),
        facts_by_month.agg(
            count("*").alias("fact_rows"), F.sum("total_amount").alias("revenue")
        ),
    )
    return monthly_totals.fillna(0, [*layer_tables, "fact_rows"])


def audit_layers(lake: Lakehouse, months: Sequence[Month]) -> DataFrame:
    """Check that the input and output of each `step` contain exactly the same trips per month (`is_intact`).

    Both sides are aggregated to a digest of their shared columns, which detects changed values even when row
    counts match and avoids shuffling trips.
    """
    silver = lake.silver.read(months)
    staging = lake.staging.read(months)
    cleaning_output = silver.unionByName(
        lake.quarantine.read(months), allowMissingColumns=True
    )
    facts = lake.fact_trips.read(months).withColumnsRenamed(_STAGING_COLUMN_MAPPING)
    step_results = [
        _reconcile_step(
            "clean", lake.bronze.read(months), cleaning_output, TRIP_SCHEMA
        ),
        _reconcile_step("load", silver, staging, STAGING_SCHEMA),
        _reconcile_step(
            "model",
            staging,
            facts,
            [*_STAGING_COLUMN_MAPPING.values(), *MEASURE_COLUMNS, "is_suspicious"],
        ),
    ]
    return reduce(DataFrame.union, step_results)


def _reconcile_step(
    step: str, input_df: DataFrame, output_df: DataFrame, columns: Collection[str]
) -> DataFrame:
    digest = content_digest(columns)
    totals = [
        df.groupBy(*BATCH_SCHEMA).agg(
            count("*").alias(f"{side}_rows"), digest.alias(f"{side}_digest")
        )
        for side, df in {"input": input_df, "output": output_df}.items()
    ]
    is_intact = equal_null("input_digest", "output_digest") & equal_null(
        "input_rows", "output_rows"
    )
    return (
        full_outer_join_all(BATCH_SCHEMA, *totals)
        .fillna(0)
        .select(
            *BATCH_SCHEMA,
            lit(step).alias("step"),
            "input_rows",
            "output_rows",
            is_intact.alias("is_intact"),
        )
    )
