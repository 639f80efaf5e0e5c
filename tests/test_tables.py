"""Tests for monthly partition replacement, scratch storage, and CSV formats."""

import itertools
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PySparkException

from meterhouse.months import Month
from meterhouse.schemas import BATCH_SCHEMA
from meterhouse.sources.bulk_csv import read_bulk_csv, write_bulk_csv
from meterhouse.sources.filesystem import Folder
from meterhouse.sources.progress import Stage
from meterhouse.sources.scratch import (
    IntermediateTables,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)
from meterhouse.sources.tables import MonthlyTable, Table, literal_table
from tests.support import assert_rows, read_data_files

TABLE_SCHEMA = {"note": "string"} | BATCH_SCHEMA
MAY, JUNE = Month(2026, 5), Month(2026, 6)


@pytest.fixture
def table(spark, tmp_path) -> MonthlyTable:
    table = MonthlyTable(spark, str(tmp_path / "notes"), TABLE_SCHEMA)
    table.overwrite(
        literal_table(
            spark, [("may", *MAY), ("june", *JUNE), ("june", *JUNE)], TABLE_SCHEMA
        )
    )
    return table


def test_missing_table_or_partition_reads_as_empty(spark, table, tmp_path):
    missing_table = MonthlyTable(spark, str(tmp_path / "missing"), TABLE_SCHEMA)
    for df in (
        missing_table.read(),
        missing_table.read([MAY]),
        table.read([Month(2020, 1)]),
    ):
        assert df.dtypes == list(TABLE_SCHEMA.items()) and df.isEmpty()


def test_replace_preserves_files_in_other_partitions(spark, table):
    files_before = read_data_files(table.path)
    table.replace(
        literal_table(spark, [("new", *JUNE), ("stray", *MAY)], TABLE_SCHEMA), [JUNE]
    )
    assert_rows(table.read(), [("may", *MAY), ("new", *JUNE)])
    assert files_before.keys() & read_data_files(table.path).keys() == {
        name for name in files_before if "batch_month=5" in name
    }


def test_replace_with_no_rows_empties_partition(spark, table):
    table.replace(literal_table(spark, [("new", *MAY)], TABLE_SCHEMA), [MAY, JUNE])
    assert_rows(table.read(), [("new", *MAY)])
    table.replace(literal_table(spark, [("back", *JUNE)], TABLE_SCHEMA), [JUNE])
    assert_rows(table.read(), [("new", *MAY), ("back", *JUNE)])


def test_overwrite_drops_partitions_missing_from_input(spark, table):
    table.overwrite(literal_table(spark, [("july", 2026, 7)], TABLE_SCHEMA))
    assert_rows(table.read(), [("july", 2026, 7)])


def test_failed_replace_preserves_existing_rows(spark, table):
    files_before = read_data_files(table.path)
    failing_expr = "IF(id = 99, raise_error('disk on fire'), 'new') AS note"
    df = spark.range(100, numPartitions=4).selectExpr(
        failing_expr, "2026 AS batch_year", "6 AS batch_month"
    )
    with pytest.raises(PySparkException, match="disk on fire"):
        table.replace(df, [MAY, JUNE])
    assert read_data_files(table.path) == files_before
    table.replace(literal_table(spark, [("new", *JUNE)], TABLE_SCHEMA), [JUNE])
    assert_rows(table.read(), [("may", *MAY), ("new", *JUNE)])


def test_table_survives_failed_overwrite_and_supports_self_overwrite(spark, tmp_path):
    table = Table(spark, str(tmp_path / "numbers"), {"id": "bigint"})
    table.overwrite(spark.range(3))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.overwrite(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('disk on fire'), id) AS id"
            )
        )
    table.overwrite(table.read().selectExpr("id * 2 AS id"))
    assert_rows(table.read(), [(0,), (2,), (4,)])


@pytest.mark.parametrize(("working_renames", "rows"), [(0, 3), (1, 3), (2, 5)])
def test_overwrite_is_atomic_when_any_rename_fails(
    spark, tmp_path, monkeypatch, working_renames, rows
):
    table = Table(spark, str(tmp_path / "numbers"), {"id": "bigint"})
    original_move = Folder.move
    call_counter = itertools.count()
    table.overwrite(spark.range(3))

    def move_or_fail(*args):
        if next(call_counter) >= working_renames:
            raise OSError("the store is gone")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Folder, "move", move_or_fail)
        table.overwrite(spark.range(5))
    assert table.read().count() == rows
    table.overwrite(spark.range(7))
    assert table.read().count() == 7


@pytest.mark.parametrize("store_comes_back", [True, False])
@pytest.mark.parametrize("failing_rename", range(7))
def test_replace_preserves_all_partitions_when_any_rename_fails(
    spark, table, monkeypatch, failing_rename, store_comes_back
):
    april = Month(2026, 4)
    files_before = read_data_files(table.path)
    original_move = Folder.move
    call_counter = itertools.count()
    replacement_df = literal_table(
        spark, [("new", *april), ("new", *JUNE)], TABLE_SCHEMA
    )

    def move_or_fail(*args):
        rename_index = next(call_counter)
        if rename_index == failing_rename or (
            rename_index > failing_rename and not store_comes_back
        ):
            raise OSError("the store is gone")
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="gone"):
        patch.setattr(Folder, "move", move_or_fail)
        table.replace(replacement_df, [april, MAY, JUNE])

    reopened = MonthlyTable(spark, table.path, TABLE_SCHEMA)
    assert reopened.months() == [MAY, JUNE]
    assert_rows(reopened.read(), [("may", *MAY), ("june", *JUNE), ("june", *JUNE)])
    assert_rows(reopened.read([april, MAY]), [("may", *MAY)])
    assert not store_comes_back or read_data_files(table.path) == files_before

    reopened.replace(replacement_df, [JUNE])
    assert_rows(reopened.read(), [("may", *MAY), ("new", *JUNE)])


def test_empty_partition_is_distinguished_from_missing_partition(spark, table):
    table.replace(literal_table(spark, [], TABLE_SCHEMA), [JUNE, Month(2026, 8)])
    assert table.months() == [MAY, JUNE, Month(2026, 8)]
    assert table.read([JUNE, Month(2026, 8)]).isEmpty()


def test_prepared_append_is_idempotent_after_partial_commit(spark, table, tmp_path):
    df = spark.range(40, numPartitions=4).selectExpr(
        "string(id) AS note", "2026 AS batch_year", "6 AS batch_month"
    )
    prepared = table.prepare(df, str(tmp_path / "workspace"))
    assert table.read().count() == 3
    first_file = min(prepared.folder.glob("*/*/*.parquet"))
    prepared.folder.move(first_file, f"{table.folder.uri}/{first_file}")

    for _ in range(2):
        table.commit(table.prepare(df.repartition(3), str(tmp_path / "workspace")))
        assert_rows(
            table.read([JUNE]).select("note"),
            zip(["june", "june", *map(str, range(40))]),
        )
    assert prepared.partitions() == [JUNE]


@pytest.mark.parametrize("name", ["", "../bronze"])
def test_publish_mart_rejects_empty_name_and_path_traversal(spark, lake, name):
    with pytest.raises(ValueError, match="mart's name"):
        lake.publish_mart(name, spark.range(1))


def test_reading_one_month_prunes_other_partitions(table):
    files = table.read([JUNE]).inputFiles()
    assert files and all("batch_month=6" in path for path in files)


def test_materialize_writes_to_shared_folder(spark):
    df = materialize(spark.range(3))
    assert_rows(df, [(0,), (1,), (2,)])
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_intermediate_tables_are_deleted_unless_kept(spark):
    def is_stored(df) -> bool:
        return Folder(spark, df.inputFiles()[0]).exists()

    with IntermediateTables() as intermediates:
        helper_df = intermediates.store("helper", spark.range(2))
        old_state_df = intermediates.store("state", spark.range(3))
        new_state_df = intermediates.store("state", old_state_df.union(helper_df))
        assert [is_stored(df) for df in (helper_df, old_state_df, new_state_df)] == [
            True,
            False,
            True,
        ]
        intermediates.keep("state")
    assert not is_stored(helper_df) and new_state_df.count() == 5


def test_remove_temporary_rejects_non_temporary_folder(spark, tmp_path):
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_temporary()


def test_shared_folder_falls_back_to_warehouse_dir_in_local_mode():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": "file:/tables"}, sparkContext=context
    )
    assert get_shared_folder(session) == "file:/tables/meterhouse-scratch"


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_interrupted_progress_update_preserves_previous_stage(lake, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    lake.progress.record([MAY], Stage.LOADED)
    Path(lake.progress.path, "2026-06.LOA").touch()
    monkeypatch.setattr(Folder, "move", interrupt)
    with pytest.raises(InterruptedError):
        lake.progress.record([MAY], Stage.MODELLED)
    assert [lake.progress.reached(month) for month in (MAY, JUNE)] == [
        Stage.LOADED,
        Stage.RAW,
    ]


EDGE_CASE_STRINGS = [
    "",
    " ",
    " a ",
    '"',
    '""',
    "\\",
    '\\"',
    "a,b",
    "a\nb",
    "a\r\nb",
    "\r",
    "\t",
    "#x",
    "null",
    "\\n",
    "🚕",
]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.tuples(
            st.none() | st.floats(allow_nan=False, allow_infinity=False),
            st.none() | st.text('a ",\\N\r\n\té#', max_size=6),
            st.none() | st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
        ),
        min_size=30,
    )
)
def test_bulk_csv_round_trip_is_lossless_except_for_null_marker(spark, samples):
    samples = [
        *samples,
        *((0.1, text, None) for text in [*EDGE_CASE_STRINGS, "\\N", "x" * 100_000]),
    ]
    rows = [
        (number, amount, text, time, text)
        for number, (amount, text, time) in enumerate(samples)
    ]
    schema = {
        "number": "int",
        "amount": "double",
        "inner": "string",
        "time": "timestamp_ntz",
        "last": "string",
    }
    path = f"{create_scratch_folder(spark, 'test')}/csv"
    write_bulk_csv(literal_table(spark, rows, schema), path)
    expected = [[None if value == "\\N" else value for value in row] for row in rows]
    assert_rows(read_bulk_csv(spark, path, schema), expected, tolerance=0)


def test_bulk_csv_omits_header_and_fails_if_path_exists(spark, tmp_path):
    schema = {
        "nothing": "int",
        "empty": "string",
        "time": "timestamp_ntz",
        "day": "date",
        "flag": "boolean",
    }
    df = literal_table(
        spark, [(None, "", datetime(2026, 6, 1, 8, 5), date(2026, 6, 1), True)], schema
    )
    write_bulk_csv(df, str(tmp_path / "csv"))
    text = "".join(path.read_text() for path in Path(tmp_path).rglob("*.csv"))
    assert text == '\\N,"",2026-06-01 08:05:00.000000,2026-06-01,true\n'
    with pytest.raises(AnalysisException, match="already exists"):
        write_bulk_csv(df, str(tmp_path / "csv"))
