"""Schemas and reader for the corpus tables, each stored as `<name>.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

CORPUS_TABLES = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "benchmark": {"item_id": "bigint", "text": "string"},
    "labels": {"doc_id": "bigint", "quality": "int", "toxic": "int"},
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from a Parquet file or directory and cast it to its declared schema."""
    df = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
    return df.select(
        *(
            col(column).cast(dtype)
            for column, dtype in CORPUS_TABLES[table_name].items()
        )
    )


def is_held_out() -> Column:
    """Return true for the third of ids held out from training for evaluation. Null ids return false."""
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
