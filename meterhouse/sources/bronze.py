"""Bronze layer: unmodified source trips, partitioned by year and month."""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator
from functools import cached_property, partial, reduce

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, substring_index

from meterhouse.months import Month, in_months, collect_months
from meterhouse.schemas import (
    BATCH_SCHEMA,
    BRONZE_TRIP_SCHEMA,
    ORIGIN_SCHEMA,
    RAW_TRIPS_SCHEMA,
    SOURCE_COLUMN_NAMES,
    TRIP_SCHEMA,
)
from meterhouse.sources.landing import (
    FILE_LABEL_SCHEMA,
    get_content_column,
    decode_trips,
)
from meterhouse.sources.layouts import (
    DECLARED_LAYOUT,
    IRREGULAR_LAYOUT,
    get_layout_columns,
    infer_layout,
)
from meterhouse.sources.parquet_files import copy_to, open_source_file
from meterhouse.sources.scratch import materialize
from meterhouse.sources.tables import Partition, Table, literal_table

_MONTH_FOLDER = "batch_year={}/batch_month={}"
_MAX_NAME_LENGTH = 200


class Bronze:
    """Source files, stored byte for byte and read as a single table.

    Each month is subpartitioned by layout. A month is staged under `_incoming` and becomes visible only when
    complete. No data is deleted: when a month is replaced, its previous files are archived under `_superseded`.

    Bronze can inherit an existing raw trips table, `inherited_df`. That table is never copied or modified, and
    serves as the fallback for any of its months that have no Bronze files.
    """

    def __init__(
        self, spark: SparkSession, path: str, inherited_df: DataFrame | None = None
    ):
        self.spark = spark
        self.path = path
        self._files = self._table(path, DECLARED_LAYOUT)
        self._inherited = inherited_df

    @cached_property
    def _inherited_months(self) -> list[Month]:
        return [] if self._inherited is None else collect_months(self._inherited)

    def months(self) -> list[Month]:
        return sorted({*_list_months(self._files), *self._inherited_months})

    def read(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read raw trips with lowercase column names, scanning only the files for `months` (default: all)."""
        scan_dfs = self._scans(months, self._scan)
        return (
            reduce(DataFrame.union, scan_dfs)
            if scan_dfs
            else literal_table(self.spark, [], RAW_TRIPS_SCHEMA)
        )

    def read_with_origin(self, months: Iterable[Month] | None = None) -> DataFrame:
        """Read raw trips with file and row lineage columns, which are null for inherited trips."""
        union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
        empty_df = literal_table(self.spark, [], RAW_TRIPS_SCHEMA | ORIGIN_SCHEMA)
        trips_df = reduce(
            union_by_name, self._scans(months, self._scan_with_origin), empty_df
        )
        return trips_df.withColumn(
            "file_id", substring_index("bronze_file", "_", 1).try_cast("bigint")
        )

    def store(self, raw_df: DataFrame) -> list[Month]:
        """Overwrite months from a DataFrame of raw trips and return the months written."""
        load_id = uuid.uuid4().hex
        self._incoming(load_id).append(_to_bronze_schema(raw_df))
        return self._publish(load_id)

    def append(self, raw_df: DataFrame, staging_dir: str) -> None:
        """Append rows to their months. Retries with the same `staging_dir` are idempotent."""
        staged_table = self._files.prepare(_to_bronze_schema(raw_df), staging_dir)
        if shadowed_months := set(_list_months(staged_table)) & (
            set(self._inherited_months) - set(_list_months(self._files))
        ):
            raise ValueError(
                f"Adding rows would hide the inherited trips of {min(shadowed_months)}"
            )
        self._files.commit(staged_table)

    def promote(self, files_df: DataFrame) -> list[Month]:
        """Overwrite months with their source files and return the months written."""
        load_id = uuid.uuid4().hex
        _copy_files(files_df, self._incoming(load_id).folder.uri)
        return self._publish(load_id)

    def add(self, files_df: DataFrame) -> None:
        """Add source files to their months. Files are stored by ID, so this is idempotent."""
        _copy_files(files_df, self._files.folder.uri)

    def drifted_files(self, months: Collection[Month]) -> DataFrame:
        """Return a manifest of the files in `months` with schema drift. Only these can lose values when cast."""
        partitions = self._files.partitions()
        return self._deliveries(
            [
                part
                for part in partitions
                if part[:2] in months and part[2] != DECLARED_LAYOUT
            ]
        )

    def _deliveries(self, partitions: list[Partition]) -> DataFrame:
        paths = [
            f"{self.path}/{_MONTH_FOLDER.format(*month)}/layout={layout}"
            for *month, layout in partitions
        ]
        if paths:
            files_df = (
                self.spark.read.format("binaryFile")
                .option("basePath", self.path)
                .load(paths)
            )
        else:
            files_df = literal_table(
                self.spark, [], BATCH_SCHEMA | {"path": "string", "length": "bigint"}
            )
        return files_df.selectExpr(
            "xxhash64(path) AS file_id",
            *BATCH_SCHEMA,
            "path AS file_name",
            "path AS file_path",
            "length AS size_bytes",
        )

    def _scans(
        self,
        months: Iterable[Month] | None,
        scan_fn: Callable[[str, list[Partition]], DataFrame],
    ) -> list[DataFrame]:
        """Return one DataFrame per layout in `months`, plus one for the inherited table, if any."""
        requested_months = None if months is None else set(months)
        partitions_by_layout = defaultdict(list)
        replaced_months = set()
        for year, month, layout in self._files.partitions():
            if requested_months is None or (year, month) in requested_months:
                partitions_by_layout[layout].append((year, month, layout))
                replaced_months.add(Month(year, month))
        scan_dfs = [
            scan_fn(layout, partitions)
            for layout, partitions in partitions_by_layout.items()
        ]
        if self._inherited is not None:
            is_current = (
                ~in_months(replaced_months)
                if requested_months is None
                else in_months(requested_months - replaced_months)
            )
            scan_dfs.append(
                self._inherited.where(is_current).selectExpr(*RAW_TRIPS_SCHEMA)
            )
        return scan_dfs

    def _scan(self, layout: str, partitions: list[Partition]) -> DataFrame:
        if layout == IRREGULAR_LAYOUT:
            return decode_trips(self._deliveries(partitions), strict=True).selectExpr(
                *RAW_TRIPS_SCHEMA
            )
        bronze_df = self._table(self.path, layout).read(partitions)
        casts = [
            f"try_cast({SOURCE_COLUMN_NAMES[name]} AS {sql_type}) AS {name}"
            for name, sql_type in TRIP_SCHEMA.items()
        ]
        return bronze_df.selectExpr(*casts, *BATCH_SCHEMA)

    def _scan_with_origin(self, layout: str, partitions: list[Partition]) -> DataFrame:
        if layout != IRREGULAR_LAYOUT:
            origin_exprs = (
                "_metadata.file_name AS bronze_file",
                "_metadata.row_index + 1 AS row_position",
            )
            return self._scan(layout, partitions).selectExpr("*", *origin_exprs)
        files_df = self._deliveries(partitions)
        file_names_df = files_df.select(
            "file_id", substring_index("file_path", "/", -1).alias("bronze_file")
        )
        trips_df = decode_trips(files_df, strict=True).join(
            materialize(file_names_df), "file_id"
        )
        return trips_df.select(*RAW_TRIPS_SCHEMA, "bronze_file", "row_position")

    def _table(self, path: str, layout: str) -> Table:
        columns = {**get_layout_columns(layout), **BATCH_SCHEMA, "layout": "string"}
        return Table(self.spark, path, columns, (*BATCH_SCHEMA, "layout"))

    def _incoming(self, load_id: str) -> Table:
        return self._table(f"{self.path}/_incoming/{load_id}", DECLARED_LAYOUT)

    def _publish(self, load_id: str) -> list[Month]:
        months = _list_months(self._incoming(load_id))
        folder = self._files.folder
        for month_dir in (_MONTH_FOLDER.format(*month) for month in months):
            if folder.exists(month_dir):
                folder.move(month_dir, f"_superseded/{load_id}/{month_dir}")
            folder.move(f"_incoming/{load_id}/{month_dir}", month_dir)
        return months


def _to_bronze_schema(raw_df: DataFrame) -> DataFrame:
    return (
        raw_df.selectExpr(*RAW_TRIPS_SCHEMA)
        .toDF(*BRONZE_TRIP_SCHEMA, *BATCH_SCHEMA)
        .withColumn("layout", lit(DECLARED_LAYOUT))
    )


def _list_months(table: Table) -> list[Month]:
    return sorted({Month(year, month) for year, month, _ in table.partitions()})


def _copy_files(files_df: DataFrame, root_uri: str) -> None:
    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source_file in batch.to_pylist():
                month_dir = _MONTH_FOLDER.format(
                    source_file["batch_year"], source_file["batch_month"]
                )
                stem = re.sub(
                    r"[^A-Za-z0-9-]",
                    "_",
                    source_file["file_name"].removesuffix(".parquet"),
                )
                target_name = (
                    f"{source_file['file_id']}_{stem[:_MAX_NAME_LENGTH]}.parquet"
                )
                with open_source_file(source_file) as stream:
                    copy_to(
                        stream,
                        f"{root_uri}/{month_dir}/layout={infer_layout(pq.read_schema(stream))}",
                        target_name,
                    )
            yield batch.select(["file_id"])

    selected_df = files_df.select(
        *FILE_LABEL_SCHEMA, "file_name", get_content_column(files_df)
    )
    selected_df.mapInArrow(copy_partition, "file_id bigint").write.format("noop").mode(
        "append"
    ).save()
