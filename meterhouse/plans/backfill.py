"""Clean and load a range of months in one run, and record its metrics for monitoring."""

from pyspark.sql import DataFrame

from meterhouse.cleaning.clean import clean_months
from meterhouse.monitoring.runs import Run
from meterhouse.months import Month, month_range
from meterhouse.sources.lakehouse import Lakehouse
from meterhouse.warehouse.staging import load_months


def backfill(lake: Lakehouse, first: Month, last: Month) -> DataFrame:
    """Reprocess the Bronze months from `first` through `last`, overwriting them in Silver, quarantine and staging.

    All months share the same Spark jobs, so a long range makes full use of the cluster. Appends the per-month
    counts and the run duration to the monitoring table, and returns the appended rows.
    """
    run = Run()
    months = sorted(set(month_range(first, last)) & set(lake.bronze.months()))
    metrics = clean_months(lake, months)
    load_months(lake, months)
    return run.record(lake.backfills, metrics)
