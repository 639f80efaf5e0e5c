"""Queries that train and apply the models on a folder of input tables."""

import calendar
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.learning import anomalies, forecast, predictions, rhythms, tariff
from meterhouse.months import Month, before_month, in_months, collect_months
from meterhouse.sources.inputs import read_input


def _read_trips_and_latest_month(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Month]:
    raw_trips = read_input(spark, data_dir, "raw_trips")
    return filter_valid_trips(raw_trips), max(
        collect_months(raw_trips), default=Month(1970, 1)
    )


def _split_history_and_latest_trips(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    trips, latest_month = _read_trips_and_latest_month(spark, data_dir)
    return trips.where(before_month(latest_month)), trips.where(
        in_months([latest_month])
    )


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's standard tariff: base fare, price per mile and price per minute."""
    return tariff.fit_tariffs(read_valid_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the latest month's trip durations with a model trained on the earlier months."""
    history, latest_trips = _split_history_and_latest_trips(spark, data_dir)
    return predictions.predict_durations(
        predictions.fit_duration_model(history), latest_trips
    )


def predict_card_tip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tip probability for the latest month's card trips with a model trained on the earlier months."""
    history, latest_trips = _split_history_and_latest_trips(spark, data_dir)
    return predictions.predict_card_tips(
        predictions.fit_tip_model(history), latest_trips
    )


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast hourly pickups per zone for the last seven days of the latest month, using only earlier data."""
    trips, month = _read_trips_and_latest_month(spark, data_dir)
    last_day = date(*month, calendar.monthrange(*month)[1])
    return forecast.forecast_week(trips, last_day - timedelta(days=6))


def cluster_zones_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by hourly demand profile, such as morning, evening and night zones."""
    return rhythms.cluster_zones(read_valid_trips(spark, data_dir))


def score_trip_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid trip by how anomalous its combination of fare, distance, duration and route is."""
    return anomalies.score_trips(read_valid_trips(spark, data_dir))
