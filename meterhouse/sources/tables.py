"""Parquet tables with a declared schema, supporting full and partition-level overwrites."""

from collections.abc import Collection, Iterable, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterhouse.months import Month, in_months
from meterhouse.schemas import BATCH_SCHEMA, Columns, to_ddl
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.open_files import ROW_GROUP_BYTES, keeping_files_open
from meterhouse.sources.swap import FolderSwap

# Partition column values, in order. A shorter tuple is a prefix that matches all partitions under it.
Partition = tuple[int | str, ...]

_COMPLETE_MARKER = "_complete"
# Marker file that preserves an empty partition's folder, distinguishing it from a missing partition.
_PRESENT_MARKER = "_present"


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Build a local relation from a few Python rows. Spark knows its size and needs no Python worker to read it."""
    values = list(zip(*rows, strict=True)) or [()] * len(columns)
    return spark.createDataFrame(
        pa.table([pa.array(column) for column in values], list(columns)),
        to_ddl(columns),
    )


class Table:
    """A folder of Parquet files with optional Hive-style partitioning.

    Only the declared columns are written, and partition columns are never null. If the folder is missing,
    the table reads as empty. Writes use the session's compression codec unless `compression` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition_by: Iterable[str] = (),
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self.partition_by = tuple(partition_by)
        self.compression = compression

    @cached_property
    def folder(self) -> Folder:
        return Folder(self.spark, self.path)

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.folder.create()

    def create_partitions(self, partitions: Iterable[Partition]) -> None:
        """Create an empty partition for each of `partitions` that does not exist."""
        for subfolder in map(self._subfolder, partitions):
            if not self.folder.exists(subfolder):
                self.folder.write_text(f"{subfolder}/{_PRESENT_MARKER}", "")

    def partitions(self) -> list[Partition]:
        """List existing partitions in sorted order, reading only folder names."""
        if self._swap.is_unfinished():
            return sorted(
                [*self._not_swapped(), *self._at(self._swap.outgoing).partitions()]
            )
        return self._listed()

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. Other partitions are pruned before file listing.

        While a replacement is uncommitted, this returns the previous version, including any files already moved out.
        """
        if self._is_moved_out():
            return self._at(self._beside("outgoing")).read(partitions)
        if not self._swap.is_unfinished():
            return self._scan(partitions)
        prefixes = self.partitions() if partitions is None else list(partitions)
        unswapped = [
            p
            for p in self._not_swapped()
            if any(p[: len(prefix)] == prefix for prefix in prefixes)
        ]
        return self._scan(unswapped).union(self._at(self._swap.outgoing).read(prefixes))

    def files(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Return the partition values and `length` of each data file. For writers only, as it calls `recover` first."""
        self.recover()
        columns = {name: self.columns[name] for name in self.partition_by} | {
            "length": "bigint"
        }
        files_df = literal_table(self.spark, [], columns)
        if paths := self._paths(partitions):
            listing_df = (
                self.spark.read.format("binaryFile")
                .option("basePath", self.path)
                .load(paths)
            )
            # Spark infers no partition columns when the folders contain no files.
            files_df = files_df.unionByName(listing_df, allowMissingColumns=True)
        return files_df.select(*columns)

    def append(self, df: DataFrame) -> None:
        self.recover()
        self._write(df, "append")

    def prepare(self, df: DataFrame, workspace: str) -> "Table":
        """Stage `df` for `commit` to append, unless it is already staged in `workspace`.

        The workspace must be a folder dedicated to this append, on the table's filesystem. With the same workspace,
        both steps can be interrupted at any point and retried, and the rows are still appended exactly once.
        """
        staged_table = self._at(workspace)
        if not staged_table.folder.exists(_COMPLETE_MARKER):
            staged_table.overwrite_in_place(df)
            staged_table.folder.write_text(_COMPLETE_MARKER, "")
        return staged_table

    def commit(self, staged_table: "Table") -> None:
        """Move any remaining files staged by `prepare` into this table."""
        self.recover()
        for file in staged_table.folder.glob(
            "*/" * len(self.partition_by) + "*.parquet"
        ):
            staged_table.folder.move(file, f"{self.folder.uri}/{file}")

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, preserving the existing data if the write fails or is interrupted.

        The rows are written to a spare folder, which is then swapped with the table's folder. The spare therefore
        holds the previous version until the next overwrite.
        """
        self.recover()
        if not self.folder.exists():
            self.append(df)
            return
        spare_path = self._beside("spare")
        outgoing_path = self._beside("outgoing")
        if self.folder.exists(outgoing_path):
            self.folder.move(outgoing_path, spare_path)
        self._at(spare_path).overwrite_in_place(df)
        self.folder.move(self.folder.uri, outgoing_path)
        try:
            self.folder.move(spare_path, self.folder.uri)
        finally:
            self.recover()
        self.folder.move(outgoing_path, spare_path)

    def overwrite_in_place(self, df: DataFrame) -> None:
        """Overwrite the whole table non-atomically. For intermediate tables, where data loss on failure is harmless."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Replace the partitions present in `df` using dynamic partition overwrite.

        A failed task changes nothing, but an interruption during Spark's final renames can lose a partition. Use this
        only if the same rows can be written again; otherwise use `replace`.
        """
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")

    def replace(self, df: DataFrame, partitions: Collection[Partition]) -> None:
        """Replace `partitions` with `df`, emptying any for which `df` has no rows.

        If the write fails or is interrupted, the existing data is preserved and no new rows are visible. `df` may be
        derived from the table itself. Replaced files are archived in the sibling `_replaced` folder.
        """
        self._swap.begin()
        staged_table = self._at(self._swap.incoming)
        staged_table.append(df)
        staged_table.create_partitions(partitions)
        self.create()
        self._swap.commit(
            [self._subfolder(partition) for partition in staged_table.partitions()]
        )

    def recover(self) -> None:
        """Restore the previous version after an interrupted overwrite or partition swap."""
        if self._is_moved_out():
            self.folder.move(self._beside("outgoing"), self.folder.uri)
        self._swap.roll_back()

    @property
    def _swap(self) -> FolderSwap:
        return FolderSwap(self.folder, self._beside("swap"), self._beside("replaced"))

    def _at(self, path: str) -> "Table":
        return Table(
            self.spark, path, self.columns, self.partition_by, self.compression
        )

    def _listed(self) -> list[Partition]:
        pattern = self._subfolder(["*"] * len(self.partition_by))
        return (
            sorted(map(self._parse, self.folder.glob(pattern)))
            if self.partition_by
            else []
        )

    def _not_swapped(self) -> list[Partition]:
        swapped_subfolders = self._swap.entered()
        return [
            partition
            for partition in self._listed()
            if self._subfolder(partition) not in swapped_subfolders
        ]

    def _paths(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return [self.path] if self.folder.exists() else []
        return [f"{self.path}/{subfolder}" for subfolder in self._stored(partitions)]

    def _scan(self, partitions: Iterable[Partition] | None) -> DataFrame:
        if not (paths := self._paths(partitions)):
            return literal_table(self.spark, [], self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).selectExpr(*self.columns)

    def _is_moved_out(self) -> bool:
        """Return whether an overwrite has moved the old data out but not yet moved the new data in."""
        return not self.folder.exists() and self.folder.exists(self._beside("outgoing"))

    def _beside(self, role: str) -> str:
        parent, _, name = self.folder.uri.rpartition("/")
        return f"{parent}/_{role}/{name}"

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        writer = (
            df.selectExpr(*self.columns)
            .write.partitionBy(*self.partition_by)
            .mode(mode)
            .options(**options)
        )
        with keeping_files_open(df.sparkSession):
            writer.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
                self.path, compression=self.compression
            )

    def _stored(self, partitions: Iterable[Partition]) -> list[str]:
        return list(
            filter(self.folder.exists, sorted(set(map(self._subfolder, partitions))))
        )

    def _subfolder(self, partition: Sequence) -> str:
        return "/".join(
            f"{name}={value}"
            for name, value in zip(self.partition_by, partition, strict=False)
        )

    def _parse(self, subfolder: str) -> Partition:
        segments = (segment.split("=", 1) for segment in subfolder.split("/"))
        return tuple(
            value if self.columns[name] == "string" else int(value)
            for name, value in segments
        )


class MonthlyTable(Table):
    """A table partitioned by year and month, where each month is always replaced in full."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        compression: str | None = None,
    ):
        super().__init__(spark, path, columns, BATCH_SCHEMA, compression)

    def months(self) -> list[Month]:
        """List the months that have a partition, including empty ones."""
        return [Month(*partition) for partition in self.partitions()]

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table, preserving the existing data if the write fails or is interrupted."""
        super().replace(df, self.months())

    def replace(self, df: DataFrame, partitions: Collection[Month]) -> None:
        """Replace only the given months, ignoring rows from any other month."""
        super().replace(df.where(in_months(partitions)), partitions)
