"""Tests for the ML models against exact solutions, holdout months and synthetic cases."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from meterhouse.cleaning.queries import read_valid_trips
from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.learning import queries
from meterhouse.learning.anomalies import score_trips
from meterhouse.learning.forecast import forecast_week
from meterhouse.learning.predictions import (
    fit_duration_model,
    fit_tip_model,
    predict_card_tips,
    predict_durations,
)
from meterhouse.learning.rhythms import cluster_zones
from meterhouse.learning.tariff import fit_tariffs
from meterhouse.months import Month
from meterhouse.schemas import TRIP_SCHEMA
from tests.support import NOON, assert_rows, make_df, make_trip, collect_tuples

JUNE = Month(2026, 6)
IN_MAY = datetime(2026, 5, 5)
TYPICAL_TRIP_FILTER = "0 < trip_distance <= 100 and 0 < trip_duration_minutes <= 180"


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def trips(spark, medium_data) -> pd.DataFrame:
    return to_pandas(read_valid_trips(spark, medium_data))


def test_tariffs_match_least_squares_solution(spark, medium_data, trips):
    expected = []
    standard_rate_pdf = trips.query(
        f"ratecodeid == 1 and fare_amount <= 500 and {TYPICAL_TRIP_FILTER}"
    )
    for (year, month), group in standard_rate_pdf.groupby(
        ["batch_year", "batch_month"]
    ):
        design_matrix = np.column_stack(
            [np.ones(len(group)), group.trip_distance, group.trip_duration_minutes]
        )
        coefficients, [rss], *_ = np.linalg.lstsq(design_matrix, group.fare_amount)
        expected.append(
            (
                int(year),
                int(month),
                len(group),
                *coefficients.tolist(),
                float(np.sqrt(rss / len(group))),
            )
        )
    assert_rows(queries.fare_regression(spark, medium_data), expected)


@pytest.mark.parametrize(
    ("rides", "tariff"),
    [
        ([(1.1, 5), (2.3, 7), (0.7, 30)], (3.0, 2.5, 0.5, 0.0)),
        ([(1.1, 5), (2.3, 7)] * 9, (None,) * 4),
        ([(0.1, minutes) for minutes in range(1, 40)], (None,) * 4),
        ([(0.1 * n + 0.3, 3 * n) for n in range(1, 40)], (None,) * 4),
    ],
    ids=["exact", "two points", "constant miles", "in step"],
)
def test_tariff_is_null_without_unique_solution(spark, rides, tariff):
    rows = [
        make_trip(
            minutes=minutes,
            trip_distance=miles,
            fare_amount=3 + 2.5 * miles + 0.5 * minutes,
        )
        for miles, minutes in rides
    ]
    assert_rows(
        fit_tariffs(filter_valid_trips(make_df(spark, rows))),
        [(*JUNE, len(rides), *tariff)],
    )


def test_duration_model_beats_median_baseline_on_holdout_month(
    spark, medium_data, trips
):
    typical_pdf = trips.query(TYPICAL_TRIP_FILTER)
    is_holdout = (typical_pdf.batch_year == 2026) & (typical_pdf.batch_month == 6)
    result = to_pandas(queries.predict_trip_duration(spark, medium_data))
    assert sorted(result.actual_minutes) == sorted(
        typical_pdf.trip_duration_minutes[is_holdout]
    )
    assert result.predicted_minutes.between(0, 180).all()
    baseline_mae = (
        (
            result.actual_minutes
            - typical_pdf.trip_duration_minutes[~is_holdout].median()
        )
        .abs()
        .mean()
    )
    assert (
        result.actual_minutes - result.predicted_minutes
    ).abs().mean() <= 0.6 * baseline_mae


def test_tip_model_meets_auc_threshold_on_holdout_month(spark, medium_data, trips):
    result = to_pandas(queries.predict_card_tip(spark, medium_data))
    card_tips = trips.query(
        "batch_year == 2026 and batch_month == 6 and payment_type == 1"
    ).tip_amount.dropna()
    assert (
        sorted(result.is_tipped) == sorted(card_tips > 0)
        and result.tip_probability.between(0, 1).all()
    )
    num_tipped = result.is_tipped.sum()
    u_statistic = (
        result.tip_probability.rank()[result.is_tipped].sum()
        - num_tipped * (num_tipped + 1) / 2
    )
    assert u_statistic / (num_tipped * (len(result) - num_tipped)) >= 0.68


@pytest.mark.parametrize(
    "history",
    [
        [],
        [make_trip(IN_MAY)],
        [
            make_trip(IN_MAY, minutes=n, pulocationid=n % 3, tip_amount=float(n % 3))
            for n in range(1, 30)
        ],
    ],
    ids=["none", "one trip", "some"],
)
def test_predictions_handle_null_and_unseen_features_without_target_leakage(
    spark, history
):
    null_features = dict.fromkeys(
        [
            "vendorid",
            "pulocationid",
            "dolocationid",
            "ratecodeid",
            "congestion_surcharge",
        ]
    )
    same_feature_trips = [
        make_trip(pulocationid=-7),
        make_trip(pulocationid=-7, minutes=99, tip_amount=9.0, total_amount=21.5),
    ]
    train_df = filter_valid_trips(make_df(spark, history))
    test_df = filter_valid_trips(
        make_df(spark, [make_trip(**null_features), *same_feature_trips])
    )
    minutes = [
        value
        for *_, value in collect_tuples(
            predict_durations(fit_duration_model(train_df), test_df)
        )
    ]
    probabilities = [
        value
        for *_, value in collect_tuples(
            predict_card_tips(fit_tip_model(train_df), test_df)
        )
    ]
    assert all(0 <= value <= 180 for value in minutes) and minutes[1] == minutes[2]
    assert (
        all(0 <= value <= 1 for value in probabilities)
        and probabilities[1] == probabilities[2]
    )


def test_model_save_and_load_preserves_predictions(spark, tmp_path):
    trips_df = filter_valid_trips(
        make_df(
            spark,
            [make_trip(minutes=5 + zone, pulocationid=zone) for zone in range(5)] * 9,
        )
    )
    model = fit_duration_model(trips_df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_rows(
        predict_durations(loaded_model, trips_df),
        collect_tuples(predict_durations(model, trips_df)),
    )


def test_forecast_beats_recent_zone_mean_baseline(spark, large_data):
    week_start = datetime(2026, 6, 24)
    pickups_df = read_valid_trips(spark, large_data).selectExpr(
        "pulocationid", "tpep_pickup_datetime AS at"
    )
    pickups_pdf = to_pandas(pickups_df.dropna())
    train_pdf = pickups_pdf[pickups_pdf["at"] < week_start]
    test_pdf = pickups_pdf[
        pickups_pdf["at"].between(week_start, datetime(2026, 7, 1), "left")
    ]
    result = to_pandas(queries.forecast_zone_demand(spark, large_data))

    assert (
        len(result) == 168 * train_pdf.pulocationid.nunique()
        and result.predicted_trips.between(0, 1000).all()
    )
    actual = (
        test_pdf.groupby(["pulocationid", test_pdf["at"].dt.floor("h")])
        .size()
        .to_dict()
    )
    zone_hours = zip(result.pulocationid, result.hour_start, strict=True)
    assert [actual.get(zone_hour, 0) for zone_hour in zone_hours] == list(
        result.actual_trips
    )
    recent_mean = train_pdf[
        train_pdf["at"] >= week_start - timedelta(days=28)
    ].pulocationid.value_counts() / (28 * 24)
    baseline_mse = (
        (result.actual_trips - result.pulocationid.map(recent_mean).fillna(0)) ** 2
    ).mean()
    assert (
        (result.actual_trips - result.predicted_trips) ** 2
    ).mean() <= 0.9 * baseline_mse


def test_forecast_excludes_target_week_from_training(spark):
    history = [make_trip(NOON - timedelta(weeks=lag)) for lag in range(1, 9)]
    holdout_trips = [
        *[make_trip(NOON + timedelta(hours=1))] * 5,
        make_trip(pulocationid=9),
        make_trip(None),
        make_trip(pulocationid=None),
    ]
    result = forecast_week(
        filter_valid_trips(make_df(spark, history + holdout_trips)), date(2026, 6, 15)
    )
    assert result.count() == 168
    nonzero_hours_df = result.where("actual_trips + predicted_trips > 0")
    assert_rows(
        nonzero_hours_df, [(1, NOON, 0, 1.0), (1, NOON + timedelta(hours=1), 5, 0.0)]
    )


@pytest.mark.parametrize(
    ("flooded_weeks", "least", "most"),
    [([2], 15, 30), ([7, 8, 9, 10, 11], 15, 30), ([1, 2, 3], 700, 1000)],
)
def test_forecast_ignores_transient_spikes_but_tracks_level_shifts(
    spark, flooded_weeks, least, most
):
    normal_trips = [
        make_trip(NOON - timedelta(weeks=lag), pulocationid=zone)
        for lag in range(1, 17)
        for zone in (1, 2)
    ] * 20
    spike_trips = [
        make_trip(NOON - timedelta(weeks=lag)) for lag in flooded_weeks
    ] * 1000
    result = forecast_week(
        filter_valid_trips(make_df(spark, normal_trips + spike_trips)),
        date(2026, 6, 15),
    )
    [(predicted,)] = collect_tuples(
        result.where("pulocationid = 1 AND predicted_trips > 0").select(
            "predicted_trips"
        )
    )
    assert least <= predicted <= most


def test_zone_clusters_have_lower_inertia_than_single_cluster(
    spark, medium_data, trips
):
    counts = pd.crosstab(trips.pulocationid, trips.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    result = to_pandas(queries.cluster_zones_by_demand(spark, medium_data)).sort_values(
        "pulocationid"
    )

    assert list(result.pulocationid) == list(counts.index) and list(
        result.trips
    ) == list(counts.sum(axis=1))
    assert list(result.peak_hour) == list(profiles.argmax(axis=1)) and set(
        result.cluster_id
    ) == {0, 1, 2, 3}
    centroids = np.array(
        [
            profiles[result.cluster_id == cluster_id].mean(axis=0)
            for cluster_id in result.cluster_id
        ]
    )
    assert np.allclose(
        result.centre_distance, np.linalg.norm(profiles - centroids, axis=1)
    )
    assert (result.centre_distance**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("pickups", "expected"), [(29, []), (30, [(1, 30, 12, 0, 0.0)])]
)
def test_clustering_handles_fewer_zones_than_clusters(spark, pickups, expected):
    rows = [*[make_trip()] * pickups, make_trip(None), make_trip(pulocationid=None)]
    assert_rows(cluster_zones(filter_valid_trips(make_df(spark, rows))), expected)


def test_injected_anomalies_missed_by_threshold_rules_score_highest(spark):
    rng = random.Random(5)

    def make_random_trip(
        zone: int, miles: float, minutes_per_mile: float = 5, fare_per_mile: float = 3
    ) -> dict:
        fare = 3 + fare_per_mile * miles * rng.uniform(0.9, 1.1)
        minutes = minutes_per_mile * miles * rng.uniform(0.8, 1.2)
        return make_trip(
            minutes=minutes,
            dolocationid=zone,
            trip_distance=miles,
            fare_amount=fare,
            total_amount=fare * 1.2,
        )

    normal_trips = [
        make_random_trip(zone, zone * rng.uniform(0.9, 1.1))
        for zone in (1, 2, 4, 20)
        for _ in range(150)
    ]
    injected_trips = {
        "time_for_distance": make_random_trip(1, 1, minutes_per_mile=120),
        "distance_for_route": make_random_trip(1, 20),
        "fare_for_distance": make_random_trip(2, 2, fare_per_mile=100),
        "total_for_fare": make_random_trip(2, 2) | {"total_amount": 300.0},
    }
    null_trip = dict.fromkeys(TRIP_SCHEMA) | {"batch_year": 2026, "batch_month": 6}
    scores_df = score_trips(
        filter_valid_trips(
            make_df(spark, [*normal_trips, *injected_trips.values(), null_trip])
        )
    )
    assert (
        scores_df.where("anomaly_score >= 0").count()
        == len(normal_trips) + len(injected_trips) + 1
    )
    anomalies_df = scores_df.where("is_anomaly").select(
        "main_signal", "total_amount", "is_suspicious"
    )
    assert_rows(
        anomalies_df,
        [
            (signal, row["total_amount"], False)
            for signal, row in injected_trips.items()
        ],
    )


def test_anomalies_are_rare_and_include_extreme_distances(spark, medium_data, trips):
    scores_pdf = to_pandas(queries.score_trip_anomalies(spark, medium_data))
    assert len(scores_pdf) == len(trips) and 0 < scores_pdf.is_anomaly.mean() < 0.05
    assert scores_pdf.query("trip_distance > 1000").is_anomaly.all()


def test_extreme_trips_without_peer_group_are_flagged_as_anomalies(spark, medium_data):
    rare_fields = {
        "minutes": 1,
        "vendorid": 77,
        "pulocationid": 901,
        "dolocationid": 902,
    }
    injected_trips = [
        make_trip(
            **rare_fields, trip_distance=95.0, fare_amount=490.0, total_amount=9000.0
        ),
        make_trip(
            **rare_fields, trip_distance=80.0, fare_amount=450.0, total_amount=1.0
        ),
        make_trip(
            **rare_fields | {"minutes": 95},
            trip_distance=60.0,
            fare_amount=220.0,
            total_amount=260.0,
        ),
    ]
    scores_df = score_trips(
        read_valid_trips(spark, medium_data).union(
            filter_valid_trips(make_df(spark, injected_trips))
        )
    )
    flags_df = scores_df.where("vendorid = 77").select("trip_distance", "is_anomaly")
    assert_rows(flags_df, [(95.0, True), (80.0, True), (60.0, False)])
