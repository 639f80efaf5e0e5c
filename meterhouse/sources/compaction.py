"""Compaction of the small files produced by streaming writes and daily appends. Row data is unchanged."""

import math
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, crc32, create_map, lit, struct

from meterhouse.sources.tables import Partition, Table

TARGET_FILE_BYTES = 128 << 20


class FileSizes(NamedTuple):
    """Data file count and size statistics for one partition."""

    files: int
    total_bytes: int
    largest_file_bytes: int

    def are_too_many(self, target_bytes: int) -> bool:
        return self.files > math.ceil(2 * self.total_bytes / target_bytes)

    def are_compact(self, target_bytes: int) -> bool:
        return (
            not self.are_too_many(target_bytes)
            and self.largest_file_bytes <= 2 * target_bytes
        )


def get_file_sizes(
    table: Table, partitions: Iterable[Partition] | None = None
) -> dict[Partition, FileSizes]:
    """Return size statistics for each partition with files. Opens no files and collects one row per partition."""
    files_by_partition = table.files(partitions).groupBy(struct(*table.partition_by))
    rows = files_by_partition.agg(
        count("*"), F.sum("length"), F.max("length")
    ).collect()
    return {tuple(partition): FileSizes(*stats) for partition, *stats in rows}


def compact(
    table: Table,
    partitions: Iterable[Partition] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> dict[Partition, tuple[FileSizes, FileSizes]]:
    """Rewrite partitions into files of about `target_bytes` and return their file sizes before and after.

    A partition is skipped if its files average at least about half the target and none exceeds twice the target.
    Small files compress poorly and inflate the size estimate, so a partition that ends up below that average is
    compacted again, which makes a second run a no-op. No rows are lost on failure.
    """
    if target_bytes < 1:
        raise ValueError(f"The target file size must be positive, not {target_bytes}")
    sizes_before = sizes_after = get_file_sizes(table, partitions)
    pending = [
        partition
        for partition, sizes in sizes_before.items()
        if not sizes.are_compact(target_bytes)
    ]
    while pending:
        target_file_counts = {
            partition: math.ceil(sizes_after[partition].total_bytes / target_bytes)
            for partition in pending
        }
        table.replace(_repartition_for_compaction(table, target_file_counts), pending)
        sizes_after = (
            sizes_after
            | dict.fromkeys(pending, FileSizes(0, 0, 0))
            | get_file_sizes(table, pending)
        )
        pending = [
            partition
            for partition in pending
            if sizes_after[partition].are_too_many(target_bytes)
        ]
    return {
        partition: (sizes_before[partition], sizes_after[partition])
        for partition in sorted(sizes_before)
    }


def _repartition_for_compaction(
    table: Table, target_file_counts: Mapping[Partition, int]
) -> DataFrame:
    """Distribute each table partition's rows round-robin across its own range of tasks.

    Rows are assigned by their position in the file rather than by value, so duplicates do not cause skew and
    the assignment is deterministic across task retries.
    """
    task_range_entries, num_tasks = [], 0
    for partition, num_files in target_file_counts.items():
        task_range_entries += [
            lit(list(map(str, partition))),
            lit([num_tasks, num_files]),
        ]
        num_tasks += num_files
    task_range = create_map(*task_range_entries)[
        array(*(col(name).cast("string") for name in table.partition_by))
    ]
    round_robin_index = crc32("_metadata.file_path") + col("_metadata.row_index")
    return table.read(target_file_counts).repartitionById(
        num_tasks, (task_range[0] + round_robin_index % task_range[1]).cast("int")
    )
