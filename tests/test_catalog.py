from meterhouse.schemas import STAGING_SCHEMA
from meterhouse.streaming.totals import DailyRevenueStream
from meterhouse.warehouse.catalog import publish_to_catalog
from tests.support import make_df, make_trip, collect_tuples


def test_publish_skips_empty_streaming_mart(spark, lake, tmp_path):
    make_df(spark, [make_trip(minutes=-1)]).write.parquet(str(tmp_path / "inbox"))
    DailyRevenueStream(lake).catch_up(str(tmp_path / "inbox"))
    assert "daily_revenue" not in publish_to_catalog(lake, "no_trips")
    assert spark.table("no_trips.fact_trips").isEmpty()
