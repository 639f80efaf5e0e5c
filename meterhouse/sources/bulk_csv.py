"""CSV format for database bulk loaders: no header, quotes escaped by doubling, and `\\N` for null.

Round trips are lossless, except that a string equal to the null marker is read back as null.
"""

from pyspark.sql import DataFrame, SparkSession

from meterhouse.schemas import Columns, to_ddl

NULL_MARKER = "\\N"

# Multiline CSV files are not splittable, so file size determines the size of each read task.
_ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {
    "header": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_bulk_csv(df: DataFrame, path: str) -> None:
    """Write `df` to a new directory of CSV files, one or more per task. Fails if the path already exists."""
    writer = df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    writer.option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)


def read_bulk_csv(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Read bulk-load CSV files with an explicit schema, failing on malformed records."""
    return (
        spark.read.schema(to_ddl(columns))
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
