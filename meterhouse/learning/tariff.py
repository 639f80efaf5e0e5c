"""Estimating the standard tariff from metered fares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from meterhouse.cleaning.trips import SUSPICIOUS_THRESHOLDS
from meterhouse.schemas import BATCH_SCHEMA

STANDARD_RATE_CODE = 1
MAX_PLAUSIBLE_MINUTES = 180

# Relative tolerance: a fraction of variance below this is treated as rounding error.
_EPSILON = 1e-12


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Return the trips whose distance and duration are positive and within plausible limits."""
    miles = col("trip_distance")
    minutes = col("trip_duration_minutes")
    within_limits = (miles <= SUSPICIOUS_THRESHOLDS["trip_distance"]) & (
        minutes <= MAX_PLAUSIBLE_MINUTES
    )
    return trips.where((miles > 0) & (minutes > 0) & within_limits)


def fit_tariffs(trips: DataFrame) -> DataFrame:
    """Fit each batch's base fare, price per mile and price per minute by least squares on standard-rate trips.

    A single aggregation computes each month's means and covariances, from which the normal equations are solved.
    If distance or duration is constant, or the two are collinear, there is no unique solution and the fit is null.
    """
    fare = col("fare_amount")
    miles = col("trip_distance")
    minutes = col("trip_duration_minutes")
    var_fare = var_pop(fare)
    var_miles = var_pop(miles)
    var_minutes = var_pop(minutes)
    cov_miles_minutes = covar_pop(miles, minutes)
    cov_miles_fare = covar_pop(miles, fare)
    cov_minutes_fare = covar_pop(minutes, fare)

    determinant = var_miles * var_minutes - cov_miles_minutes**2
    features_vary = (F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))
    is_full_rank = (
        features_vary
        & (count("*") > 2)
        & (determinant > var_miles * var_minutes * _EPSILON)
    )
    per_mile = (
        cov_miles_fare * var_minutes - cov_minutes_fare * cov_miles_minutes
    ) / when(is_full_rank, determinant)
    per_minute = (
        cov_minutes_fare * var_miles - cov_miles_fare * cov_miles_minutes
    ) / when(is_full_rank, determinant)
    var_residual = var_fare - per_mile * cov_miles_fare - per_minute * cov_minutes_fare

    is_metered = (col("ratecodeid") == STANDARD_RATE_CODE) & (
        fare <= SUSPICIOUS_THRESHOLDS["fare_amount"]
    )
    metered_trips = filter_plausible_trips(trips).where(is_metered)
    return metered_trips.groupBy(*BATCH_SCHEMA).agg(
        count("*").alias("trips"),
        (avg(fare) - per_mile * avg(miles) - per_minute * avg(minutes)).alias(
            "base_fare"
        ),
        per_mile.alias("per_mile"),
        per_minute.alias("per_minute"),
        when(var_residual <= var_fare * _EPSILON, 0.0)
        .otherwise(sqrt(var_residual))
        .alias("rmse"),
    )
