"""SparkSession setup for the CLI. Every job also accepts a caller-provided session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from meterhouse.sources.filesystem import Folder

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # This is also the minimum split size for a scan, and 1 MB of Parquet holds 40,000 trips.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site adds milliseconds per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

SHUFFLE_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Trip data grows to about three times its Parquet size when shuffled.
_PARQUET_BYTES_PER_PARTITION = 64 << 20
# Above this limit, the overhead of tracking partitions outweighs the cost of spilling.
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions use cluster defaults unless overridden."""
    builder = SparkSession.builder.appName("meterhouse").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(
        spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(spark: SparkSession, *paths: str) -> None:
    """Increase the initial shuffle partition count to fit the data under `paths`, unless it is already set.

    Adaptive query execution coalesces small partitions but never splits aggregation partitions. With Spark's
    default of 200, each would reach hundreds of gigabytes in a large lakehouse.
    """
    if spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None):
        return
    total_bytes = sum(Folder(spark, path).size_bytes() for path in paths)
    num_partitions = min(total_bytes // _PARQUET_BYTES_PER_PARTITION, _MAX_PARTITIONS)
    if num_partitions > get_shuffle_partitions(spark):
        spark.conf.set(SHUFFLE_PARTITIONS_SETTING, num_partitions)
