"""Expressions on wall-clock timestamps (`timestamp_ntz`). None of them depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    current_timestamp,
    dayofmonth,
    expr,
    floor,
    get,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    to_date,
    translate,
    weekday,
    when,
    year,
    zeroifnull,
)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_EPOCH_SHIFT_DAYS = 1_000_000

# Capture groups: date and time, then the sign, hours and minutes of the UTC offset.
_ISO_TIMESTAMP_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(?::\d{2}(?:[.,]\d+)?)?)"
    r"(?:Z|([+-])([01]\d|2[0-3])(?::?([0-5]\d))?)?\z"
)


def epoch_seconds_sql(ts_col: str) -> str:
    """Return a SQL expression string for epoch seconds, rounded down, for use in rules.

    `unix_timestamp` rounds towards the epoch, so pre-1970 timestamps are shifted past it before conversion.
    """
    shifted = f"unix_timestamp(`{ts_col}` + INTERVAL {_EPOCH_SHIFT_DAYS} DAYS) - {_EPOCH_SHIFT_DAYS * SECONDS_PER_DAY}"
    return f"IF(`{ts_col}` < TIMESTAMP_NTZ '1970-01-01', {shifted}, unix_timestamp(`{ts_col}`))"


def time_bucket(ts_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width bucket containing the timestamp, counted from the Unix epoch."""
    return floor(expr(epoch_seconds_sql(ts_col)) / bucket_seconds)


def hour_start(ts_col: str) -> Column:
    """Truncate a timestamp to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    return to_date(ts_col).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts_col))


def date_key(date_col: str) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: str) -> Column:
    """Return the date's month as a yyyyMM integer."""
    return year(date_col) * 100 + month(date_col)


def is_weekend(date_col: str) -> Column:
    """Return true for Saturdays and Sundays."""
    return weekday(date_col) >= 5


def parse_utc(column: str) -> Column:
    """Parse an ISO-8601 timestamp to `timestamp_ntz` in UTC. No offset means UTC; invalid input returns null."""
    local_ts, sign, hours, minutes = (
        regexp_extract(column, _ISO_TIMESTAMP_PATTERN, group) for group in range(1, 5)
    )
    offset = [
        zeroifnull(concat(sign, part).try_cast("int")) for part in (hours, minutes)
    ]
    return translate(local_ts, ",", ".").try_cast("timestamp_ntz") - make_dt_interval(
        lit(0), *offset
    )


def current_timestamp_when(condition: Column) -> Column:
    """Return the query start timestamp where the condition is true, and null otherwise.

    Spark would inline a bare timestamp into the stage's generated code, forcing the JVM to recompile it for
    every run and micro-batch. Wrapping it in an array passes it as data, so the generated code can be reused.
    """
    return get(array(current_timestamp()), when(condition, 0))
