"""Calendar month utilities. Trips are delivered, cleaned, loaded and replaced in monthly batches."""

from collections import namedtuple
from collections.abc import Iterable
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit, make_date

from meterhouse.schemas import BATCH_SCHEMA

# Name of a published monthly file, formatted with (year, month).
MONTH_FILE_FORMAT = "yellow_tripdata_%04d-%02d.parquet"


class Month(namedtuple("Month", "year month")):
    """A validated (year, month) pair that sorts chronologically."""

    __slots__ = ()

    def __new__(cls, year: int, month: int) -> Self:
        if month not in range(1, 13):
            raise ValueError(f"A month is a number from 1 to 12, not {month!r}")
        if year not in range(1, 10000):
            raise ValueError(f"A year is a number from 1 to 9999, not {year!r}")
        return super().__new__(cls, int(year), int(month))

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse a `YYYY-MM` string."""
        year, _, month = text.partition("-")
        return cls(int(year), int(month))

    @property
    def key(self) -> int:
        """The month as a yyyyMM integer."""
        return self.year * 100 + self.month

    @property
    def file_name(self) -> str:
        return MONTH_FILE_FORMAT % self

    def plus(self, num_months: int) -> Self:
        """Return this month offset by `num_months`, which may be negative."""
        year, month_index = divmod(self.year * 12 + self.month - 1 + num_months, 12)
        return type(self)(year, month_index + 1)

    def __str__(self) -> str:
        return f"{self.year:04d}-{self.month:02d}"


def month_range(start: Month, end: Month) -> list[Month]:
    """Return all months from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"The range {start} to {end} ends before it starts")
    return [
        start.plus(offset)
        for offset in range((end.year - start.year) * 12 + end.month - start.month + 1)
    ]


def with_adjacent_months(months: Iterable[Month]) -> list[Month]:
    """Return the given months plus adjacent months, whose valid pickups can fall on the same days."""
    return sorted({month.plus(offset) for month in months for offset in (-1, 0, 1)})


def in_months(months: Iterable[Month]) -> Column:
    """Build a predicate for the given batches that can be pushed down to the Parquet scan."""
    month_set = set(months)
    range_starts = sorted(
        (year, month) for year, month in month_set if (year, month - 1) not in month_set
    )
    range_ends = sorted(
        (year, month) for year, month in month_set if (year, month + 1) not in month_set
    )
    predicates = [
        f"(batch_year = {year} AND batch_month BETWEEN {start} AND {end})"
        for (year, start), (_, end) in zip(range_starts, range_ends, strict=True)
    ]
    return expr(" OR ".join(predicates) or "false")


def before_month(month: Month) -> Column:
    """Build a predicate for batches before `month` that can be pushed down to the Parquet scan."""
    year = col("batch_year")
    return (year < month.year) | (
        (year == month.year) & (col("batch_month") < month.month)
    )


def batch_key() -> Column:
    """Return a row's batch month as a yyyyMM integer."""
    return col("batch_year") * 100 + col("batch_month")


def batch_start_date() -> Column:
    """Return the first day of a row's batch month."""
    return make_date("batch_year", "batch_month", lit(1))


def collect_months(df: DataFrame) -> list[Month]:
    """Return the distinct batch months in `df` in chronological order. Only one row per month is collected."""
    return sorted(Month(*row) for row in df.select(*BATCH_SCHEMA).distinct().collect())


def count_by_month(df: DataFrame, count_col: str) -> DataFrame:
    """Return the row count per batch in a column named `count_col`."""
    return df.groupBy(*BATCH_SCHEMA).agg(count("*").alias(count_col))
