"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

The data directory contains the `documents`, `labels` and `benchmark` tables. Every stage except packing filters
rows without modifying them. Null text is treated as empty, rows with a null id are evaluated on their text, exact
deduplication keeps one of each set of identical rows, and empty input produces no sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from meterhouse.llm.decontamination import drop_contaminated
from meterhouse.llm.exact_dedup import drop_exact_duplicates
from meterhouse.llm.inputs import is_held_out, read_corpus
from meterhouse.llm.near_dedup import drop_near_duplicates
from meterhouse.llm.packing import pack_sequences, write_buckets
from meterhouse.llm.quality import drop_low_quality, fit_quality_model
from meterhouse.llm.tokenizing import load_default_vocabulary
from meterhouse.session import build_session, scale_shuffle_partitions
from meterhouse.sources.scratch import IntermediateTables


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop low-quality documents. No-op without labels."""
    labels = read_corpus(spark, data_dir, "labels").where(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, labels))


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Cluster texts transitively by five-word shingle similarity >= 0.8 and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. No-op if the benchmark is empty."""
    return drop_contaminated(docs, read_corpus(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and split them into sequences whose lengths are powers of two."""
    return pack_sequences(docs, load_default_vocabulary())


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return the packed sequences, materializing each stage's output in the shared directory."""
    docs = read_corpus(spark, data_dir, "documents")
    with IntermediateTables() as intermediate_tables:
        for _, stage in STAGES:
            docs = intermediate_tables.store("corpus", stage(spark, docs, data_dir))
        intermediate_tables.keep("corpus")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "data", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output", help="a new folder, which gets a subfolder for each sequence length"
    )
    args = parser.parse_args()
    spark = build_session()
    scale_shuffle_partitions(spark, f"{args.data}/documents.parquet")
    write_buckets(run(spark, args.data), args.output)


if __name__ == "__main__":
    main()
