"""Detect benchmark items in documents, even when their sentences have been reordered or split up.

A *seed* is a word n-gram of the minimum tile length, so every tile consists of seeds shared by both sides. Documents
are reduced to the words covered by benchmark seeds, joined to the items on those seeds, and verified with greedy
string tiling. Case and punctuation are ignored. The benchmark can be any size: only a bounded-size Bloom filter is
broadcast.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
    sequence,
    size,
    struct,
)

from meterhouse.llm.batches import Ragged, map_texts
from meterhouse.llm.documents import DOCUMENT_KEY, select_keyed_text, without
from meterhouse.llm.tiling import greedy_string_tiling
from meterhouse.llm.words import hash_alphanumeric_tokens, hash_shingles
from meterhouse.operators.joins import null_safe_join
from meterhouse.sources.scratch import IntermediateTables, materialize

# Cap the Bloom filter at 32 MB. Extra false positives send more words to the join but don't affect the results.
_MAX_FILTER_BITS = 1 << 28
_FILTER_BITS_PER_SEED = 4096

_EXCERPT_SCHEMA = "words array<bigint>, positions array<bigint>, seeds array<bigint>"
_TILE_FIELDS = ("item_start", "doc_start", "length")


@dataclass(frozen=True)
class ContaminationConfig:
    """Match thresholds: tiles of at least `min_match` words must cover the `coverage` fraction of an item's words.

    The defaults use short tiles to catch reordered short sentences, and 50% coverage to catch partial quotes.
    """

    min_match: int = 4
    coverage: Fraction = Fraction(1, 2)

    def words_needed(self, word_count: Column) -> Column:
        return ceil(
            word_count.cast("bigint")
            * self.coverage.numerator
            / self.coverage.denominator
        )


def find_benchmark_leaks(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the `DOCUMENT_KEY`, `item_id`, `coverage` and `tiles` for every benchmark item found in a document.

    Tiles use zero-based word offsets and are ordered longest first. Null or empty texts and items shorter than a tile
    never match. Items with identical words are reported under their smallest ID, which is null only if all their IDs
    are null. Duplicate documents are reported once, and texts are searched in full regardless of length. The result
    is empty if either input is empty.
    """
    with IntermediateTables() as intermediates:
        items_df = intermediates.store(
            "items", _deduplicate_items(benchmark_df, config.min_match)
        )
        item_seeds_df = items_df.select(
            "item", posexplode("seeds").alias("start", "seed")
        )
        bloom_filter = documents_df.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(item_seeds_df)
        )

        excerpt_col = map_texts(
            "text",
            partial(_extract_excerpts, config.min_match, bloom_filter),
            _EXCERPT_SCHEMA,
        )
        scanned_df = intermediates.store(
            "scanned",
            select_keyed_text(documents_df).select(
                *DOCUMENT_KEY, excerpt_col.alias("excerpt")
            ),
        )
        excerpts_df = (
            scanned_df.select(*DOCUMENT_KEY, "excerpt.*")
            .where("size(seeds) > 0")
            .distinct()
        )
        excerpts_df = intermediates.store(
            "excerpts", excerpts_df.withColumn("excerpt", monotonically_increasing_id())
        )
        doc_seeds_df = excerpts_df.select("excerpt", explode("seeds").alias("seed"))

        required_seeds_df = intermediates.store(
            "needed",
            _select_required_seeds(
                item_seeds_df, doc_seeds_df.groupBy("seed").count(), config
            ),
        )
        candidates_df = intermediates.store(
            "candidates",
            doc_seeds_df.join(required_seeds_df, "seed")
            .select("excerpt", "item")
            .distinct(),
        )
        pairs_df = candidates_df.join(
            items_df.select("item", "item_id", "item_words"), "item"
        ).join(excerpts_df, "excerpt")
        return materialize(_verify_candidate_pairs(pairs_df, config))


def flag_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and the number of `leaked_items`.

    `item_id`, `coverage` and `tiles` describe the item with the highest coverage, with ties broken by smallest ID.
    Clean documents have a null item, zero coverage and no tiles. See `find_benchmark_leaks` for edge cases.
    """
    ranked_leak = struct(
        (-col("coverage")).alias("rank"),
        isnull("item_id"),
        "item_id",
        "coverage",
        "tiles",
    )
    leaks_by_document = find_benchmark_leaks(
        documents_df, benchmark_df, config
    ).groupBy(*DOCUMENT_KEY)
    summary_df = materialize(
        leaks_by_document.agg(
            count("*").alias("items"), F.min(ranked_leak).alias("best")
        )
    )
    return null_safe_join(
        select_keyed_text(documents_df), summary_df, DOCUMENT_KEY, "left"
    ).selectExpr(
        "doc_id",
        "items IS NOT NULL AS contaminated",
        "coalesce(items, 0) AS leaked_items",
        "best.item_id",
        "coalesce(best.coverage, 0) AS coverage",
        "coalesce(best.tiles, array()) AS tiles",
    )


def drop_contaminated(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop documents in which `find_benchmark_leaks` finds a benchmark item."""
    return without(
        documents_df,
        find_benchmark_leaks(documents_df, benchmark_df, config).select(*DOCUMENT_KEY),
    )


def _deduplicate_items(benchmark_df: DataFrame, ngram_size: int) -> DataFrame:
    """Return one row per distinct `item_words`, with a surrogate key, its smallest `item_id` and ordered `seeds`."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = hash_alphanumeric_tokens(texts)
        return pa.StructArray.from_arrays(
            [
                _to_signed_hashes(words),
                _to_signed_hashes(hash_shingles(words, ngram_size)),
            ],
            ["item_words", "seeds"],
        )

    tokenized_col = map_texts(
        "text", tokenize, "item_words array<bigint>, seeds array<bigint>"
    )
    items_df = (
        benchmark_df.select("item_id", tokenized_col.alias("parts"))
        .groupBy("parts")
        .agg(F.min("item_id").alias("item_id"))
    )
    return items_df.select(
        monotonically_increasing_id().alias("item"), "item_id", "parts.*"
    )


def _build_bloom_filter(seeds_df: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter as a byte array of power-of-two size, indexed by each `seed`'s low bits."""
    target_bits = max(seeds_df.count(), 1) * _FILTER_BITS_PER_SEED
    num_bits = min(1 << math.ceil(math.log2(target_bits)), _MAX_FILTER_BITS)
    bit_mask = expr("shiftleft(1L, int(pmod(seed, 64)))")
    blocks_df = seeds_df.groupBy(expr(f"pmod(seed, {num_bits}) DIV 64")).agg(
        bit_or(bit_mask)
    )
    block_indices, block_values = (
        column.to_numpy() for column in blocks_df.toArrow().columns
    )
    bitset = np.zeros(num_bits // 64, "<i8")
    bitset[block_indices] = block_values
    return bitset.view(np.uint8)


def _extract_excerpts(
    ngram_size: int, bloom_filter: Broadcast, texts: pa.Array
) -> pa.Array:
    """Return each text's seeds that pass the Bloom filter, plus the words they cover and those words' positions."""
    words = hash_alphanumeric_tokens(texts)
    bitset = bloom_filter.value
    seeds = hash_shingles(words, ngram_size)
    bit_indices = (seeds.values & np.uint64(len(bitset) * 8 - 1)).astype(np.int64)
    may_match = (bitset[bit_indices >> 3] >> (bit_indices & 7)) & 1 == 1

    hits = seeds.with_values(np.arange(len(may_match))).where(may_match)
    starts = hits.values + np.repeat(
        words.offsets[:-1] - seeds.offsets[:-1], hits.lengths
    )
    is_covered = np.zeros(len(words.values), bool)
    is_covered[starts[:, None] + np.arange(ngram_size)] = True
    flat_indices = words.with_values(np.arange(len(is_covered))).where(is_covered)
    positions = flat_indices.with_values(
        flat_indices.values - np.repeat(words.offsets[:-1], flat_indices.lengths)
    )
    columns = [
        _to_signed_hashes(words.where(is_covered)),
        positions.to_arrow(),
        _to_signed_hashes(seeds.where(may_match).distinct()),
    ]
    return pa.StructArray.from_arrays(columns, ["words", "positions", "seeds"])


def _to_signed_hashes(hashes: Ragged) -> pa.Array:
    return hashes.with_values(hashes.values.view(np.int64)).to_arrow()


def _select_required_seeds(
    item_seeds_df: DataFrame, seed_counts_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Select the rarest seeds of each `item`, at least one of which must occur in any matching document.

    A word's frequency is that of the most frequent seed covering it. If the coverage threshold requires k words, a
    matching document must cover a word no more frequent than the k-th most frequent one, and so shares a seed at
    least that rare. This keeps boilerplate found in thousands of items and millions of documents out of the join
    without losing any matches.
    """
    seed_freq_df = item_seeds_df.join(seed_counts_df, "seed", "left").fillna(
        0, ["count"]
    )
    seed_words_df = seed_freq_df.withColumn(
        "word", explode(sequence("start", col("start") + config.min_match - 1))
    )
    word_freq_df = seed_words_df.groupBy("item", "word").agg(
        F.max("count").alias("limit")
    )
    item_window = Window.partitionBy("item")
    is_cutoff = row_number().over(
        item_window.orderBy(desc("limit"))
    ) == config.words_needed(count("*").over(item_window))
    cutoffs_df = (
        word_freq_df.withColumn("is_last", is_cutoff)
        .where("is_last")
        .select("item", "limit")
    )
    return (
        seed_freq_df.join(cutoffs_df, "item")
        .where("count BETWEEN 1 AND limit")
        .select("item", "seed")
        .distinct()
    )


def _verify_candidate_pairs(
    pairs_df: DataFrame, config: ContaminationConfig
) -> DataFrame:
    tile_type = pa.list_(pa.struct(dict.fromkeys(_TILE_FIELDS, pa.int64())))

    def tile_pairs(
        item_words: pa.Array, words: pa.Array, positions: pa.Array
    ) -> pa.Array:
        rows = zip(item_words, words, positions, strict=True)
        tiles_per_pair = [
            _tile_excerpt(*(field.values.to_numpy() for field in row), config.min_match)
            for row in rows
        ]
        return pa.array(tiles_per_pair, tile_type)

    fields_ddl = ", ".join(f"{name} bigint" for name in _TILE_FIELDS)
    # Mark the UDF nondeterministic so Spark doesn't evaluate it twice, for the filter and for the projection.
    tiling_udf = arrow_udf(
        tile_pairs, f"array<struct<{fields_ddl}>>"
    ).asNondeterministic()
    min_words = config.words_needed(size("item_words"))
    covered_words = aggregate(
        "tiles.length", lit(0).cast("bigint"), lambda total, length: total + length
    )
    return (
        pairs_df.where(size("words") >= min_words)
        .withColumn("tiles", tiling_udf("item_words", "words", "positions"))
        .where(covered_words >= min_words)
        .select(
            *DOCUMENT_KEY,
            "item_id",
            (covered_words / size("item_words")).alias("coverage"),
            "tiles",
        )
    )


def _tile_excerpt(
    item_words: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple]:
    """Tile an item against an excerpt. A sentinel that matches no word hash fills each gap so no tile spans one."""
    gaps = np.flatnonzero(np.diff(positions) > 1) + 1
    words, positions = np.insert(words, gaps, 0), np.insert(positions, gaps, 0).tolist()
    tiles = greedy_string_tiling(item_words.tolist(), words.tolist(), min_match)
    return [
        (item_start, positions[excerpt_start], length)
        for item_start, excerpt_start, length in tiles
    ]
