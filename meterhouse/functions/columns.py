"""Predicates and label expressions over multiple columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnotnull,
    isnull,
    log1p,
    signum,
    when,
)


def all_not_null(columns: Iterable[str | Column]) -> Column:
    """Return true where none of the columns is null."""
    return reduce(and_, map(isnotnull, columns))


def all_null(columns: Iterable[str | Column]) -> Column:
    """Return true where all of the columns are null."""
    return reduce(and_, map(isnull, columns))


def concat_matching_labels(
    conditions: Mapping[str, Column], separator: str = ","
) -> Column:
    """Concatenate the labels whose condition is true, in the given order. Return an empty string if none match."""
    return concat_ws(
        separator, *(when(condition, label) for label, condition in conditions.items())
    )


def varying_columns(columns: Iterable[str]) -> Column:
    """Return an aggregate listing the columns with multiple distinct values in a group. Null counts as a value."""
    condition_template = "min(`{0}`) < max(`{0}`) OR count(`{0}`) NOT IN (0, count(*))"
    return concat_matching_labels(
        {name: expr(condition_template.format(name)) for name in columns}
    )


def signed_log(column: str | Column) -> Column:
    """Apply a signed log transform, which preserves the order of all values, including zero and negatives."""
    return signum(column) * log1p(F.abs(column))
