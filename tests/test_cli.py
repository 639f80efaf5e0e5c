import pytest

from meterhouse import cli
from meterhouse.schemas import REISSUED_TRIPS_SCHEMA
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.sources.progress import StageOrderError
from meterhouse.streaming import STREAMS
from tests.support import make_source_table, make_df, parquet_bytes, make_trip


@pytest.fixture
def command(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main(["--root", str(tmp_path / "lake"), *map(str, args)])


@pytest.fixture
def inputs(tmp_path):
    source_table = make_source_table([make_trip(), make_trip(minutes=-1)])
    (tmp_path / "yellow_tripdata_2026-06.parquet").write_bytes(
        parquet_bytes(source_table)
    )
    zone_lines = [
        '"LocationID","Borough","Zone","service_zone"',
        '1,N,"Pier, East",C',
        "2,S,Hill,C",
        "",
    ]
    (tmp_path / "zones.csv").write_text("\r\n".join(zone_lines))
    return tmp_path


def test_run_builds_queryable_warehouse(command, inputs, capsys):
    assert (
        command("run", "2026-06", "--landing", inputs, "--zones", inputs / "zones.csv")
        == 0
    )
    cases = {
        ("sql", "SELECT pickup_zone_name FROM int_trip_enriched"): "Pier, East",
        ("report", "top_zones"): "Hill",
        ("list-reports",): "top_zones: The busiest",
        ("status",): "2026-06 modelled",
        ("test", "2026-06"): "accepted_values",
        ("learn", "trip_duration", "2026-01", "2026-06"): "Stored version",
        ("predict", "trip_duration", "2026-06"): "predicted_minutes",
        ("forecast", "2026-06-22"): "2026-06-22 12:00:00",
        ("history", "2026-06"): "success",
        ("audit", "2026-05", "2026-06"): "true",
        ("pending", "2026-05", "2026-06"): "yellow_tripdata_2026-05.parquet",
        ("backfill", "2026-01", "2026-12"): "0.5",
    }
    for args, expected in cases.items():
        capsys.readouterr()
        assert command(*args) == 0 and expected in capsys.readouterr().out


def test_stages_run_individually_and_report_failure_via_exit_code(command, inputs):
    assert command("ingest", "2026-05", "--landing", inputs) == 1
    for args in (
        ["ingest", "2026-06", "--landing", inputs],
        ["clean", "2026-06"],
        ["load", "2026-06"],
        ["build"],
    ):
        assert command(*args) == 0
    assert command("test") == 1
    assert [
        command("seed", "--zones", inputs / "zones.csv"),
        command("build"),
        command("test"),
    ] == [0, 0, 0]
    assert command("export", "2026-06", "--to", inputs / "export") == 0
    assert "".join(
        path.read_text() for path in (inputs / "export").glob("*.csv")
    ).endswith(",false,2026,6\n")


def test_clean_requires_ingested_month(command):
    with pytest.raises(StageOrderError, match="Not yet ingested: 2026-06"):
        command("clean", "2026-06")


def test_output_option_writes_all_result_rows(spark, command, tmp_path):
    assert command("--output", tmp_path / "out", "pending", "2009-01", "2026-12") == 0
    assert spark.read.parquet(f"{tmp_path}/out/months").count() == 18 * 12


def test_predict_requires_trained_model(command):
    with pytest.raises(FileNotFoundError, match="card_tip"):
        command("predict", "card_tip", "2026-06")


def test_inspect_files_detects_corrupt_and_mislabelled_files_without_ingesting(
    command, inputs, capsys
):
    assert command("inspect-files", "2026-06", "2026-06", "--landing", inputs) == 0
    (inputs / "yellow_tripdata_2026-07.parquet").write_bytes(
        parquet_bytes(make_source_table([make_trip()]))
    )
    (inputs / "yellow_tripdata_2026-08.parquet").write_bytes(b"")
    for month in ("2026-07", "2026-08"):
        capsys.readouterr()
        assert command("inspect-files", month, month, "--landing", inputs) == 1
        assert f"yellow_tripdata_{month}.parquet" in capsys.readouterr().out
    assert not (inputs / "lake").exists()


def test_inspect_commands_preview_reissues_zones_and_rules(
    spark, command, inputs, capsys
):
    (inputs / "proposed.toml").write_text(
        'suspicious = { high_fare = "fare_amount > 10" }'
    )
    make_df(spark, [make_trip(issue_no=1)], REISSUED_TRIPS_SCHEMA).write.parquet(
        str(inputs / "issues")
    )
    cases = [
        (("inspect-issues", "--issues", inputs / "issues"), "has_gaps"),
        (("republish", "--issues", inputs / "issues", "--force"), "Replaced: 2026-06"),
        (("inspect-issues", "--issues", inputs / "issues"), "unchanged"),
        (("inspect-zones", "--zones", inputs / "zones.csv"), "added"),
        (
            (
                "inspect-rules",
                "2026-06",
                "2026-06",
                "--settings",
                inputs / "proposed.toml",
            ),
            "flagged",
        ),
    ]
    for args, expected in cases:
        capsys.readouterr()
        assert command(*args) == 0 and expected in capsys.readouterr().out


def test_stream_processes_available_files_and_exits(spark, command, tmp_path):
    make_df(spark, [make_trip(), make_trip()]).write.parquet(str(tmp_path / "inbox"))
    assert (
        command(
            "stream", "distinct_trips", "--inbox", tmp_path / "inbox", "--max-files", 1
        )
        == 0
    )
    assert (
        STREAMS["distinct_trips"](Lakehouse(spark, f"{tmp_path}/lake")).read().count()
        == 1
    )


@pytest.mark.parametrize("words", [["clean"], ["clean", "2026-13"], ["clean", "2026"]])
def test_rejects_missing_or_invalid_month(command, words):
    with pytest.raises(SystemExit):
        command(*words)


def test_traced_month_supports_lineage_and_maintenance_and_rejects_truncated_reissue(
    spark, command, inputs, capsys
):
    assert command("load-traced", "2026-05", "2026-06", "--landing", inputs) == 0
    make_df(spark, [make_trip(issue_no=1)], REISSUED_TRIPS_SCHEMA).write.parquet(
        str(inputs / "issues")
    )
    trip_id = Lakehouse(spark, str(inputs / "lake")).fact_trips.read().first().trip_id
    cases = [
        (("republish", "--issues", inputs / "issues"), 1, "Replaced: nothing"),
        (("reprocess",), 0, "success"),
        (("compact",), 0, "files_after"),
        (("renew", "--zones", inputs / "zones.csv"), 0, ""),
        (("status",), 0, "2026-06 summarised"),
        (("trace", trip_id), 0, "yellow_tripdata_2026-06.parquet"),
    ]
    for args, exit_code, expected in cases:
        capsys.readouterr()
        assert command(*args) == exit_code and expected in capsys.readouterr().out
