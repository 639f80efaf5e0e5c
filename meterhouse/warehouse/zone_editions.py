"""Compare a new version of the zone lookup with the current one before replacing it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    equal_null,
    explode,
    isnull,
    struct,
    when,
)

from meterhouse.functions.columns import concat_matching_labels
from meterhouse.schemas import ROUTE_KEY, ZONES_SCHEMA

_FIELDS = [name for name in ZONES_SCHEMA if name != "location_id"]


def zone_list_changes(
    trips: DataFrame, current_zones: DataFrame, new_zones: DataFrame
) -> DataFrame:
    """Return each zone `added`, `dropped`, `changed` or `repeated` in `new_zones`, with its affected trip count.

    Loading the new version would orphan a dropped zone's trips and duplicate a repeated zone's trips in
    every join. A trip that starts and ends in the same zone counts once.
    """
    old = current_zones.select("location_id", struct(*_FIELDS).alias("old"))
    new = new_zones.groupBy("location_id").agg(
        F.min(struct(*_FIELDS)).alias("new"), count("*").alias("lines")
    )
    change_kind = (
        when(col("lines") > 1, "repeated")
        .when(isnull("old"), "added")
        .when(isnull("new"), "dropped")
        .when(col("old") != col("new"), "changed")
    )
    changed_fields = concat_matching_labels(
        {name: ~equal_null(f"old.{name}", f"new.{name}") for name in _FIELDS}
    )
    changes = old.join(new, "location_id", "full").select(
        "location_id",
        change_kind.alias("change_kind"),
        when(change_kind == "changed", changed_fields).alias("changed_fields"),
        col("old.zone").alias("old_zone"),
        col("new.zone").alias("new_zone"),
    )
    trip_zones = trips.select(
        explode(array_distinct(array(*ROUTE_KEY))).alias("location_id")
    )
    trip_counts = trip_zones.groupBy("location_id").agg(count("*").alias("trips"))
    return (
        changes.where("change_kind IS NOT NULL")
        .join(trip_counts, "location_id", "left")
        .fillna({"trips": 0})
    )
