"""Surrogate keys and row hashes derived from column values."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    md5,
    rint,
    when,
    xxhash64,
)

from meterhouse.schemas import Columns

# A number format with enough fractional digits for any double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def format_plain_decimal(column: str) -> Column:
    """Format a double as its shortest decimal string, with no exponent or trailing `.0`: 12.5, 10, 0.0004.

    A cast is much faster than `format_number`, but it uses scientific notation outside 0.001 to 10 million.
    """
    value, magnitude = col(column), F.abs(column)
    return (
        when(
            (value == rint(value)) & (magnitude < 1e15),
            value.cast("bigint").cast("string"),
        )
        .when((magnitude >= 1e-3) & (magnitude < 1e7), value.cast("string"))
        .otherwise(call_function("format_number", value, lit(_PLAIN_DECIMAL_FORMAT)))
    )


def surrogate_key(fields: Columns, null_text: str | None = None) -> Column:
    """Return the hex MD5 of the fields as a `|`-delimited string, which any SQL database can reproduce.

    Null fields are skipped, so rows with the same values in different fields collide. Pass `null_text` as a
    null placeholder to distinguish them.
    """
    parts = [
        format_plain_decimal(name) if dtype == "double" else col(name).cast("string")
        for name, dtype in fields.items()
    ]
    if null_text is not None:
        parts = [coalesce(part, lit(null_text)) for part in parts]
    return md5(concat_ws("|", *parts))


def row_hash(columns: Collection[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of the columns. Spark's hash skips nulls, so per-column null flags are hashed as well."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
