"""Streaming aggregate tables that late-arriving trips continue to update."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.functions.columns import all_not_null
from meterhouse.functions.times import hour_start, month_key
from meterhouse.operators.joins import null_safe_join, join_dimension
from meterhouse.reports.measures import summarise
from meterhouse.schemas import PICKUP, Columns
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.tables import Table
from meterhouse.streaming.job import StreamingJob


class RunningTotals(StreamingJob):
    """A streaming aggregation that upserts changed rows into a mart partitioned by month.

    Spark's state store holds one row per key, so state grows with the date range rather than the trip count.
    Each micro-batch emits its changed rows, and only their partitions are overwritten. The new contents are
    staged in a draft table first, so an interrupted overwrite is repaired when the micro-batch is replayed.
    """

    output_mode = "update"

    # The first key must be a date or timestamp; the mart is partitioned by its month.
    keys: Columns
    totals: Columns

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        columns = {**self.keys, **self.totals, "period": "int"}
        self.mart = Table(
            self.spark, f"{lake.root}/marts/{self.name}", columns, ["period"]
        )
        self._draft = Table(self.spark, f"{self.home}/draft", columns)

    def store(self, micro_batch: DataFrame, batch_id: int) -> None:
        changes = micro_batch.withColumn(
            "period", month_key(next(iter(self.keys)))
        ).persist()
        try:
            # Every micro-batch must be evaluated, even on replay, for Spark to commit its state.
            periods = changes.select("period").distinct().collect()
            marker_file = f"_portion_{batch_id}"
            if not self._draft.folder.exists(marker_file):
                unchanged = null_safe_join(
                    self.mart.read(periods),
                    changes.select(*self.keys),
                    self.keys,
                    "left_anti",
                )
                self._draft.overwrite_in_place(
                    unchanged.unionByName(changes).hint("rebalance", "period")
                )
                self._draft.folder.write_text(marker_file, "")
        finally:
            changes.unpersist()
        self.mart.overwrite_partitions(self._draft.read())

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.mart.read().drop("period")


class DailyRevenueStream(RunningTotals):
    """Trips, revenue and tips per pickup date and payment type."""

    name = "daily_revenue"
    keys = {"pickup_date": "date", "payment_type": "bigint"}
    totals = {"trips": "bigint", "revenue": "double", "tips": "double"}

    def transform(self, raw_trips: DataFrame) -> DataFrame:
        return summarise(
            filter_valid_trips(raw_trips, self.rules).where(isnotnull(PICKUP)),
            self.keys,
            *self.totals,
        )


class HourlyZoneDemandStream(RunningTotals):
    """Pickups and revenue per hour and pickup zone."""

    name = "hourly_zone_demand"
    keys = {"hour_start": "timestamp_ntz", "pulocationid": "bigint"}
    totals = {"trips": "bigint", "revenue": "double"}

    def transform(self, raw_trips: DataFrame) -> DataFrame:
        valid_trips = filter_valid_trips(raw_trips, self.rules).where(
            all_not_null([PICKUP, "pulocationid"])
        )
        return summarise(
            valid_trips,
            [hour_start(PICKUP).alias("hour_start"), "pulocationid"],
            *self.totals,
        )

    def with_boroughs(self, zones: DataFrame) -> DataFrame:
        """Return the totals with each zone's borough, joined at read time so zone lookup updates apply immediately."""
        enriched = join_dimension(
            self.read(), "pulocationid", zones, "location_id", borough="borough"
        )
        return enriched.select(*self.keys, "borough", *self.totals)
