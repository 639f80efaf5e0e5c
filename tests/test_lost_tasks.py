"""Tests that jobs write each row exactly once when every task fails after partial work and is retried."""

from datetime import datetime

from pyspark import TaskContext
from pyspark.sql import DataFrame
from meterhouse.months import Month
from meterhouse.sources import bronze
from meterhouse.sources.scratch import materialize
from tests.support import assert_rows, make_trip, collect_tuples

MAY, JUNE = Month(2026, 5), Month(2026, 6)
TRIPS = [
    make_trip(),
    make_trip(datetime(2026, 5, 5)),
    make_trip(minutes=-1),
    make_trip(None),
] * 20


def inject_task_failure(df: DataFrame) -> DataFrame:
    def yield_then_fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the task was lost")

    return df.coalesce(2).mapInArrow(yield_then_fail_first_attempt, df.schema)


def test_materialize_writes_rows_exactly_once_on_task_retry(spark):
    assert_rows(materialize(inject_task_failure(spark.range(50))), zip(range(50)))
