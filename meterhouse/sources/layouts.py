"""File *layouts*: schema signatures that encode each trip column's type as one letter.

Numeric types drift between 32-bit, 64-bit and floating point across source files, but Spark applies a single
schema to all files in a scan. Files are therefore partitioned by layout, and each layout is scanned with its
own schema and cast to the declared types.
"""

import pyarrow as pa

from meterhouse.schemas import BRONZE_TRIP_SCHEMA, Columns
from meterhouse.sources.parquet_files import to_sql_type

# Layout for files that cannot be cast safely, such as those with timezone-aware timestamps or numbers as strings.
IRREGULAR_LAYOUT = "irregular"

_TYPE_CODES = {
    "int": "i",
    "bigint": "l",
    "float": "f",
    "double": "d",
    "string": "s",
    "timestamp_ntz": "t",
}

# Maps each declared type to the other types that can be cast to it.
_CASTABLE = {
    "int": ("bigint",),
    "bigint": ("int",),
    "double": ("int", "bigint", "float"),
}

DECLARED_LAYOUT = "".join(
    _TYPE_CODES[sql_type] for sql_type in BRONZE_TRIP_SCHEMA.values()
)


def infer_layout(schema: pa.Schema) -> str:
    """Infer a file's layout from its Arrow schema."""
    if len({name.lower() for name in schema.names}) < len(schema.names):
        return IRREGULAR_LAYOUT
    # Spark can't read nanosecond timestamps as `timestamp_ntz`.
    source_types = {
        field.name: to_sql_type(field.type)
        for field in schema
        if field.type != pa.timestamp("ns")
    }
    if any(
        source_types.get(name) not in (sql_type, *_CASTABLE.get(sql_type, ()))
        for name, sql_type in BRONZE_TRIP_SCHEMA.items()
    ):
        return IRREGULAR_LAYOUT
    return "".join(_TYPE_CODES[source_types[name]] for name in BRONZE_TRIP_SCHEMA)


def get_layout_columns(layout: str) -> Columns:
    """Return the trip column names and types stored in files with this layout."""
    types_by_code = {code: sql_type for sql_type, code in _TYPE_CODES.items()}
    return {
        name: types_by_code[code]
        for name, code in zip(BRONZE_TRIP_SCHEMA, layout, strict=True)
    }
