"""Builders for small test corpora. All words, texts and addresses are synthetic."""

import random
import string
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterhouse.llm.inputs import CORPUS_TABLES
from meterhouse.sources.tables import literal_table

# Column names that the operators use internally. Every test table includes them to expose name collisions.
CLASHING_COLUMNS = (
    "text_key kept keep_id score count node block host path rule words word label labels length start tokens shard "
    "rank bundle named_id row stays excerpt place range figures"
).split()


def make_random_text(num_words: int, seed: int) -> str:
    """Generate random words, so that texts with different seeds share no phrases."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Replace `num_replacements` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Build a corpus table that includes `CLASHING_COLUMNS`, padding short rows with trailing nulls."""
    schema = CORPUS_TABLES[name]
    padded_rows = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    return with_clashing_columns(literal_table(spark, padded_rows, schema))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def write_tables(
    spark: SparkSession, data_dir: Path, tables: Mapping[str, Iterable[Sequence]]
) -> str:
    """Write all corpus tables to `data_dir` and return its path. Tables not in `tables` are written empty."""
    for name in CORPUS_TABLES:
        pq.write_table(
            table(spark, name, tables.get(name, ())).toArrow(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def read_stored_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]
