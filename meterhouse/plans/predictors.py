"""Train models on staged trips, retain every version, and run inference with the latest."""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from meterhouse.learning import predictions
from meterhouse.months import Month
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.lakehouse import Lakehouse


class Predictor(NamedTuple):
    fit: Callable[[DataFrame], PipelineModel]
    predict: Callable[[PipelineModel, DataFrame], DataFrame]


PREDICTORS = {
    "trip_duration": Predictor(
        predictions.fit_duration_model, predictions.predict_durations
    ),
    "card_tip": Predictor(predictions.fit_tip_model, predictions.predict_card_tips),
}


def train_model(lake: Lakehouse, name: str, months: Sequence[Month]) -> str:
    """Fit one of the `PREDICTORS` on the given months, save it as a new timestamped version, and return the version."""
    model = PREDICTORS[name].fit(lake.staging.read(months))
    versions_folder = _get_versions_folder(lake, name)
    version = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    # Save to a hidden path and then rename, so readers never see a partially written version.
    model.save(f"{versions_folder.uri}/_{version}")
    versions_folder.move(f"_{version}", version)
    return version


def predict(lake: Lakehouse, name: str, month: Month) -> DataFrame:
    """Apply the latest model version to a staged month, and write the predictions to `marts/predicted_<name>`."""
    versions_folder = _get_versions_folder(lake, name)
    latest_version = max(versions_folder.glob("[0-9]*"), default=None)
    if latest_version is None:
        raise FileNotFoundError(
            f"No model has been learnt yet in {versions_folder.uri}"
        )
    model = PipelineModel.load(f"{versions_folder.uri}/{latest_version}")
    return lake.publish_mart(
        f"predicted_{name}", PREDICTORS[name].predict(model, lake.staging.read([month]))
    )


def _get_versions_folder(lake: Lakehouse, name: str) -> Folder:
    return Folder(lake.spark, f"{lake.root}/models/{name}")
