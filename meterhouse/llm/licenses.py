"""Detect license notices by phrase matching and a set-similarity join, using built-in Spark functions."""

import re
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    concat,
    exists,
    explode,
    explode_outer,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from meterhouse.llm.containment import broadcast_literal_table, containment_join
from meterhouse.llm.documents import DOCUMENT_KEY, ascii_lower, select_keyed_text
from meterhouse.llm.license_notices import (
    LICENSE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseNotice,
)
from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import IntermediateTables, materialize

CONTAINMENT_THRESHOLD = Fraction(9, 10)

# Matches runs of digits, letters a-z and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Matches a newline at the end of a sentence, or a blank line, so a notice wrapped mid-sentence stays in one block.
BLOCK_END_PATTERN = r"[.!?\n][ \t\r]*+\n"


def find_notices(
    documents: DataFrame,
    templates: Sequence[LicenseNotice] = LICENSE_TEMPLATES,
    threshold: Fraction = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Find text blocks that contain at least a `threshold` fraction of a template's distinct words, in any order.

    Each row has the `DOCUMENT_KEY`, the zero-based `block` index, the `template` index and `label`, the `containment`,
    and the `shared` words by rank. Null and empty texts have no matches, long texts are not truncated, and duplicate
    documents are reported once.
    """
    spark = documents.sparkSession
    vocabulary = sorted(
        {word for template in templates for word in _tokenize_notice(template)}
    )
    token_ids = {word: token_id for token_id, word in enumerate(vocabulary)}
    vocab_df = broadcast_literal_table(
        spark, token_ids.items(), {"word": "string", "token": "int"}
    )
    labels = enumerate(template.label for template in templates)
    labels_df = broadcast_literal_table(
        spark, labels, {"template": "int", "label": "string"}
    )

    block_columns = posexplode(split(ascii_lower("text"), BLOCK_END_PATTERN)).alias(
        "block", "text"
    )
    blocks = select_keyed_text(documents).select(*DOCUMENT_KEY, block_columns)
    words = blocks.select(
        *DOCUMENT_KEY, "block", explode_outer(_tokenize_text("text")).alias("word")
    )
    sets = (
        words.join(vocab_df, "word")
        .groupBy(*DOCUMENT_KEY, "block")
        .agg(collect_set("token").alias("tokens"))
    )
    with IntermediateTables() as tables:
        template_sets = [
            {token_ids[word] for word in _tokenize_notice(template)}
            for template in templates
        ]
        return materialize(
            containment_join(tables.store("sets", sets), template_sets, threshold).join(
                labels_df, "template"
            )
        )


def scan_licenses(
    documents: DataFrame,
    phrases: Sequence[LicenseNotice] = LICENSE_PHRASES,
    templates: Sequence[LicenseNotice] = LICENSE_TEMPLATES,
    threshold: Fraction = CONTAINMENT_THRESHOLD,
) -> DataFrame:
    """Return each document's `doc_id`, `n_words`, phrase `mentions`, sorted license `labels` and `score`.

    A mention has a zero-based `word` offset and a `label`. Labels are the union of those from the mentions and from
    `find_notices`. Within a block, a match is dropped if its words are a strict subset of another match's, as with
    CC BY and CC BY-NC; equal matches are all kept. The score is the highest containment, or 0 if no template matches.
    Null text is treated as empty. There is one output row per input row, including duplicates and rows with null ids.
    """
    matches = collect_list(struct("label", "shared")).alias("matches")
    by_block = find_notices(documents, templates, threshold).groupBy(
        *DOCUMENT_KEY, "block"
    )
    blocks = by_block.agg(matches, F.max("containment").alias("containment"))
    labels = blocks.withColumn(
        "label", explode(_drop_subsumed_matches(col("matches"))["label"])
    ).groupBy(*DOCUMENT_KEY)
    notices = labels.agg(
        collect_set("label").alias("found"), F.max("containment").alias("score")
    )

    tokenized = select_keyed_text(documents).select(
        *DOCUMENT_KEY, _tokenize_text(ascii_lower("text")).alias("words")
    )
    empty_mentions = array().cast("array<struct<word: bigint, label: string>>")
    mentions = sort_array(concat(empty_mentions, *map(_find_mentions, phrases)))
    stats = tokenized.select(
        *DOCUMENT_KEY,
        size("words").cast("bigint").alias("n_words"),
        mentions.alias("mentions")
    )
    return null_safe_join(stats, materialize(notices), DOCUMENT_KEY, "left").selectExpr(
        "doc_id",
        "n_words",
        "mentions",
        "sort_array(array_union(mentions.label, coalesce(found, array()))) AS labels",
        "coalesce(score, 0) AS score",
    )


def _tokenize_text(text: Column | str) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def _tokenize_notice(notice: LicenseNotice) -> list[str]:
    return re.findall(WORD_PATTERN, notice.text.encode().lower().decode())


def _find_mentions(phrase: LicenseNotice) -> Column:
    """Find all occurrences of the phrase in `words`. Most texts lack its last word and skip the search."""
    words = col("words")
    tokens = _tokenize_notice(phrase)
    starts = when(
        array_contains(words, tokens[-1]), sequence(lit(1), size(words))
    ).otherwise(array())
    match_starts = F.filter(
        starts, lambda start: F.slice(words, start, len(tokens)) == lit(tokens)
    )
    label = lit(phrase.label).alias("label")
    return transform(
        match_starts,
        lambda start: struct((start - 1).cast("bigint").alias("word"), label),
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    def is_strict_subset(left: Column, right: Column) -> Column:
        return (size(left) < size(right)) & (size(array_except(left, right)) == 0)

    return F.filter(
        matches,
        lambda x: ~exists(
            matches, lambda y: is_strict_subset(x["shared"], y["shared"])
        ),
    )
