"""Predicting trip durations and card tips.

Both models are linear in a few categorical features, such as pickup zone and hour. Trips with identical features
are indistinguishable to such a model, so they are pre-aggregated into weighted rows. This scans the trips once,
and the solver then iterates over a table whose size is bounded by feature cardinality rather than trip count.

A fitted model is a plain `PipelineModel` that takes Silver rows, and can be saved and loaded as one. A null or
unseen category contributes nothing to a prediction.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, exp, isnotnull, least, lit, log

from meterhouse.learning.tariff import MAX_PLAUSIBLE_MINUTES, filter_plausible_trips
from meterhouse.schemas import PICKUP, ROUTE_KEY
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import literal_table

CARD_PAYMENT = 1

DURATION_CATEGORIES = {
    "origin": "pulocationid",
    "hour_of_weekday_or_weekend": "pickup_hour + IF(pickup_weekday IN (1, 7), 24, 0)",
    "length_band": "floor(ln(trip_distance) * 3)",
}
TIP_CATEGORIES = {
    "origin": "pulocationid",
    "part_of_day": "pickup_hour DIV 2",
    "vendor": "vendorid",
    "length_band": "floor(log1p(abs(trip_distance)) * 2)",
    "is_congested": "congestion_surcharge > 0",
}

# Fallback prediction when there is no training data.
DEFAULT_MINUTES_PER_MILE = 5.0

# Categories are hashed to this many features, which bounds the model size regardless of ID cardinality.
_NUM_FEATURES = 1 << 15
# Without a light ridge penalty, a rare zone whose few trips were all tipped would get an infinite coefficient.
_REG_PARAM = 0.01


def fit_duration_model(trips: DataFrame) -> PipelineModel:
    """Fit a model of minutes per mile on plausible trips, using pickup time, pickup zone and distance.

    The label is log-transformed, so the model predicts a typical trip and isn't skewed by a few traffic jams.
    """
    transformer = _build_category_transformer(DURATION_CATEGORIES)
    log_pace = log("trip_duration_minutes") - log("trip_distance")
    features = transformer.transform(filter_plausible_trips(trips))
    training_data = features.groupBy(*DURATION_CATEGORIES).agg(
        avg(log_pace).alias("label"), count("*").alias("count")
    )
    return _fit_pipeline(
        transformer,
        training_data,
        LinearRegression(),
        default_labels=[math.log(DEFAULT_MINUTES_PER_MILE)],
    )


def predict_durations(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return the plausible trips with their actual and predicted durations in minutes."""
    predicted_minutes = least(
        col("trip_distance") * exp("prediction"), lit(MAX_PLAUSIBLE_MINUTES)
    )
    return model.transform(filter_plausible_trips(trips)).select(
        PICKUP,
        *ROUTE_KEY,
        "trip_distance",
        col("trip_duration_minutes").alias("actual_minutes"),
        predicted_minutes.alias("predicted_minutes"),
    )


def fit_tip_model(trips: DataFrame) -> PipelineModel:
    """Fit a classifier for whether a card trip is tipped. The total amount is excluded to avoid target leakage."""
    transformer = _build_category_transformer(TIP_CATEGORIES)
    label = col("is_tipped").cast("double").alias("label")
    training_data = (
        transformer.transform(_prepare_card_trips(trips))
        .groupBy(*TIP_CATEGORIES, label)
        .count()
    )
    return _fit_pipeline(
        transformer, training_data, LogisticRegression(), default_labels=[0.0, 1.0]
    )


def predict_card_tips(model: PipelineModel, trips: DataFrame) -> DataFrame:
    """Return the card trips with their `is_tipped` label and predicted tip probability."""
    probability = vector_to_array("probability")[1].alias("tip_probability")
    scored = model.transform(_prepare_card_trips(trips))
    return scored.select(
        "vendorid", PICKUP, *ROUTE_KEY, "fare_amount", "is_tipped", probability
    )


def _prepare_card_trips(trips: DataFrame) -> DataFrame:
    card_trips = trips.where(
        (col("payment_type") == CARD_PAYMENT) & isnotnull("tip_amount")
    )
    return card_trips.withColumn("is_tipped", col("tip_amount") > 0)


def _build_category_transformer(categories: Mapping[str, str]) -> SQLTransformer:
    select_list = ", ".join(f"{expr} AS {name}" for name, expr in categories.items())
    return SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__")


def _fit_pipeline(
    transformer: SQLTransformer,
    training_data: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    default_labels: Sequence[float],
) -> PipelineModel:
    """Fit on rows of categories, a `label` and a `count` weight, plus one null-category row per default label."""
    feature_cols = training_data.drop("label", "count").columns
    default_rows = [(label, 1) for label in default_labels]
    default_data = literal_table(
        training_data.sparkSession, default_rows, {"label": "double", "count": "bigint"}
    )
    training_data = materialize(
        training_data.unionByName(default_data, allowMissingColumns=True)
    )

    hasher = FeatureHasher(
        numFeatures=_NUM_FEATURES,
        inputCols=feature_cols,
        categoricalCols=feature_cols,
        outputCol="features",
    )
    estimator.setParams(weightCol="count", regParam=_REG_PARAM, tol=1e-3)
    return PipelineModel(
        [transformer, hasher, estimator.fit(hasher.transform(training_data))]
    )
