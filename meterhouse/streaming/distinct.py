"""Streaming deduplication of trips, regardless of how often or how late duplicates arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import every, expr, lit, zeroifnull

from meterhouse.cleaning.trips import filter_valid_trips
from meterhouse.functions.times import date_key
from meterhouse.operators.bloom import filter_possible_matches
from meterhouse.schemas import TRIP_SCHEMA, TRIP_KEY
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.tables import Table
from meterhouse.streaming.job import StreamingJob

# `day` is the pickup date as yyyyMMdd and `period` its month as yyyyMM; both are 0 if the pickup date is null.
SEEN_KEYS_SCHEMA = {name: TRIP_SCHEMA[name] for name in TRIP_KEY} | {
    "day": "int",
    "period": "int",
}


class DistinctTripStream(StreamingJob):
    """Appends the key of each valid trip to the output table the first time it is seen.

    The output also serves as the deduplication state. Duplicates can arrive months later, so a state store would
    have to retain every key indefinitely. Instead, the output is partitioned by pickup month, which is part of the
    key, and each micro-batch is compared only with stored keys for the days it covers. A Bloom filter narrows those
    keys to possible duplicates before the shuffle, so the shuffle doesn't grow with the history.
    """

    name = "distinct_trips"

    def __init__(self, lake: Lakehouse):
        super().__init__(lake)
        self.output = Table(
            self.spark, f"{lake.root}/marts/{self.name}", SEEN_KEYS_SCHEMA, ["period"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_trips(stream_df, self.rules).select(
            *TRIP_KEY, zeroifnull(date_key("pickup_date")).alias("day")
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        days = [row.day for row in batch_df.select("day").distinct().collect()]
        if not days:
            return
        month_keys_df = self.output.read({(day // 100,) for day in days})
        day_keys_df = month_keys_df.where(f"day IN ({', '.join(map(str, days))})").drop(
            "period"
        )
        seen_keys_df = filter_possible_matches(day_keys_df, batch_df, TRIP_KEY)
        combined_df = seen_keys_df.withColumn("is_new", lit(False)).union(
            batch_df.withColumn("is_new", lit(True))
        )
        new_keys_df = (
            combined_df.groupBy(*TRIP_KEY, "day")
            .agg(every("is_new").alias("is_new"))
            .where("is_new")
        )
        output_df = new_keys_df.withColumn("period", expr("int(day DIV 100)"))
        self.output.commit(
            self.output.prepare(output_df, self.workspace(batch_id, "keys"))
        )

    def read(self) -> DataFrame:
        """Return all distinct trip keys written so far."""
        return self.output.read().select(*TRIP_KEY)
