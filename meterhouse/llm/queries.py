"""Queries that run the corpus operators with standard settings on the tables in a data directory."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterhouse.llm.decontamination import flag_contaminated
from meterhouse.llm.exact_dedup import find_exact_duplicates
from meterhouse.llm.hamming_join import MultiIndex
from meterhouse.llm.inputs import is_held_out, read_corpus
from meterhouse.llm.language import fit_language_model, identify_language
from meterhouse.llm.licenses import scan_licenses
from meterhouse.llm.near_dedup import NearDedupConfig, find_near_duplicates
from meterhouse.llm.packing import pack_sequences
from meterhouse.llm.page_diff import extract_main_text
from meterhouse.llm.quality import QUALITY_THRESHOLD, fit_quality_model, quality_score
from meterhouse.llm.tokenizing import load_default_vocabulary

# Reference implementation of `exact_copies` in DuckDB SQL, used by the tests to check its output.
EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER ranking AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    row_number() OVER ranking = 1 AS kept,
    sha256(content) AS text_sha256
FROM normalised
WINDOW ranking AS (PARTITION BY content ORDER BY chars DESC, doc_id NULLS LAST)
"""


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, and where."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text as a single line, with its length and the number of lines removed."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"), separator=" ")
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "neighbour_id",
        "shared_lines",
        "stray_lines",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all training sequences, with a checksum instead of the token ids. Each is a segment of a single document."""
    sequences = pack_sequences(
        read_corpus(spark, data_dir, "documents"), load_default_vocabulary()
    )
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    documents = read_corpus(spark, data_dir, "documents")
    model = fit_quality_model(
        documents, read_corpus(spark, data_dir, "labels").where(~is_held_out())
    )
    scored = documents.select(
        "doc_id", is_held_out().alias("held_out"), quality_score(model).alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licenses. `n_base` and `base_labels` cover the licenses it mentions by name."""
    return scan_licenses(read_corpus(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(mentions)) AS n_base",
        "array_min(mentions.word) AS first_word",
        "array_max(mentions.word) AS last_word",
        "array_join(sort_array(array_distinct(mentions.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component at a Jaccard threshold of 0.85, and whether it is kept."""
    # A pair at exactly 0.85 falls outside this index's radius (31 of 96 symbols) with probability 5e-6.
    settings = NearDedupConfig(similarity=Fraction(85, 100), index=MultiIndex(16, 6, 1))
    components = find_near_duplicates(
        read_corpus(spark, data_dir, "documents"), settings
    )
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and whether it is kept."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "text_key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    documents = read_corpus(spark, data_dir, "documents")
    prediction = identify_language(fit_language_model(documents.where(~is_held_out())))
    classified = documents.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("guess")
    )
    return classified.selectExpr(
        "doc_id", "held_out", "guess.language AS lang_pred", "guess.score"
    )
