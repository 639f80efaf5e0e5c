"""Month-over-month distribution drift detection for values that pass row-level validation.

Drift is the first sign of a unit change, a new tariff or a remapped code.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    month,
    when,
    year,
)

from meterhouse.functions.columns import signed_log
from meterhouse.months import batch_start_date
from meterhouse.operators.frequencies import count_values
from meterhouse.schemas import BATCH_SCHEMA

MONITORED_NUMERIC_COLUMNS = (
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
)
MONITORED_CATEGORICAL_COLUMNS = ("vendorid", "payment_type", "pickup_hour")

# Standard population stability index (PSI) thresholds for moderate and major shifts.
MODERATE_SHIFT, MAJOR_SHIFT = 0.1, 0.25

# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 1e-4


def distribution_drift(
    trips: DataFrame,
    numeric_cols: Sequence[str] = MONITORED_NUMERIC_COLUMNS,
    categorical_cols: Sequence[str] = MONITORED_CATEGORICAL_COLUMNS,
) -> DataFrame:
    """Compute the population stability index per column and batch against the previous month, if it has trips.

    Categorical columns use one bin per value, numeric columns use log-scale bins, and nulls get a separate bin.
    """
    bins = {name: floor(signed_log(name) * 2) for name in numeric_cols} | {
        name: col(name) for name in categorical_cols
    }
    share = col("occurrences") / F.sum("occurrences").over(
        Window.partitionBy(*BATCH_SCHEMA, "column_name")
    )
    bin_shares = count_values(trips, bins, by=BATCH_SCHEMA).withColumn("share", share)
    # Emit each month twice: as the current month and as the baseline for the next month.
    paired_shares = (
        bin_shares.withColumn("months_ago", explode(lit([0, 1])))
        .groupBy(
            add_months(batch_start_date(), "months_ago").alias("month"),
            "column_name",
            "value",
        )
        .agg(
            F.max(when(col("months_ago") == 0, col("share"))).alias("now"),
            F.max(when(col("months_ago") == 1, col("share"))).alias("before"),
        )
    )
    current_share, previous_share = (
        greatest(name, lit(_MIN_SHARE)) for name in ("now", "before")
    )
    psi_scores = paired_shares.groupBy("month", "column_name").agg(
        F.sum(
            (current_share - previous_share) * log(current_share / previous_share)
        ).alias("stability_index"),
        ((count("now") > 0) & (count("before") > 0)).alias("has_both"),
    )
    psi = col("stability_index")
    severity = (
        when(psi >= MAJOR_SHIFT, "major")
        .when(psi >= MODERATE_SHIFT, "moderate")
        .otherwise("none")
    )
    return psi_scores.where("has_both").select(
        year("month").alias("batch_year"),
        month("month").alias("batch_month"),
        "column_name",
        psi,
        severity.alias("shift"),
    )
