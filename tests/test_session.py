import pytest

from meterhouse.session import SHUFFLE_PARTITIONS_SETTING, scale_shuffle_partitions

GIGABYTE = 1 << 30


@pytest.fixture
def width(spark):
    yield lambda: spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None)
    spark.conf.unset(SHUFFLE_PARTITIONS_SETTING)


def test_shuffle_partitions_scale_with_input_size_unless_already_set(
    spark, tmp_path, width
):
    def scale_for_input_size(size_bytes: int) -> None:
        # Use a sparse dummy file so the test takes no disk space.
        with open(tmp_path / "trips.parquet", "wb") as file:
            file.truncate(size_bytes)
        scale_shuffle_partitions(spark, str(tmp_path), str(tmp_path / "missing"))

    scale_for_input_size(1000)
    assert width() is None
    scale_for_input_size(2 * GIGABYTE)
    assert width() == "32"
    scale_for_input_size(GIGABYTE)
    assert width() == "32"
