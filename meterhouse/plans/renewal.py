"""Refresh the serving tables one at a time, so that a failure never leaves a table partially written."""

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from meterhouse.cleaning.clean import clean_months
from meterhouse.plans.dashboards import aggregate_changed_months
from meterhouse.plans.stages import months_behind
from meterhouse.reports.demand import daily_trip_metrics
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import Stage
from meterhouse.warehouse.staging import load_months, staged_trips
from meterhouse.warehouse.star_schema import (
    STAGING_SOURCE,
    replace_calendar,
    replace_fact_rows,
)

DAILY_MART = "daily_trip_metrics"


class TableRefreshError(RuntimeError):
    """Raised when a table fails to refresh. Tables later in the refresh order are left unchanged."""

    def __init__(self, table_name: str):
        super().__init__(f"{table_name} could not be renewed")
        self.table_name = table_name


def refresh_warehouse(lake: Lakehouse, zones: DataFrame) -> None:
    """Refresh staging, the date dimension, the fact table and the daily mart from Bronze, and publish `zones`.

    Tables are refreshed in dependency order, and only stale months are read. A failed write is rolled back
    and raises `TableRefreshError`. A rerun resumes from the stored progress.
    """
    if months_to_clean := months_behind(lake, Stage.CLEANED):
        clean_months(lake, months_to_clean)
    if months_to_load := months_behind(lake, Stage.LOADED):
        with _wrap_refresh_errors(STAGING_SOURCE):
            load_months(lake, months_to_load)
    if months_to_model := months_behind(lake, Stage.MODELLED):
        trips = staged_trips(lake, months_to_model)
        with lake.progress.advancing(months_to_model, Stage.MODELLED):
            with _wrap_refresh_errors("dim_date"):
                replace_calendar(lake, trips, months_to_model)
            with _wrap_refresh_errors("fact_trips"):
                replace_fact_rows(lake, trips, months_to_model)
    with _wrap_refresh_errors(DAILY_MART):
        aggregate_changed_months(lake)
        lake.publish_mart(DAILY_MART, daily_trip_metrics(lake.hourly_totals.read()))
    with _wrap_refresh_errors("dim_zone"):
        lake.zone_seed.overwrite(zones)
        lake.dim_zone.overwrite(lake.zone_seed.read())


@contextmanager
def _wrap_refresh_errors(table_name: str) -> Iterator[None]:
    try:
        yield
    except (PySparkException, Py4JJavaError, OSError) as error:
        raise TableRefreshError(table_name) from error
