"""Near-duplicate detection: a Hamming join on MinHash signatures, verified against the full shingle sets.

Documents with identical shingle sets form one graph node. Nodes that are likely to be similar are assigned to the
same size-bounded blocks. The join produces candidate groups, the nodes of two blocks that must be compared. Each group
is verified in one task and emits at most one edge per node, so the pairs within a cluster are never enumerated.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from meterhouse.llm.batches import Ragged, map_groups, iter_chunk_slices
from meterhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    deduplicate_by_verdict,
)
from meterhouse.llm.hamming_join import (
    MultiIndex,
    find_candidate_groups,
    find_shared_buckets,
)
from meterhouse.llm.minhash import build_shingle_sets, minhash_sketch
from meterhouse.operators.bloom import filter_possible_matches
from meterhouse.operators.components import connected_components
from meterhouse.operators.joins import null_safe_join, join_dimension
from meterhouse.sources.scratch import IntermediateTables, materialize

# Fanout of the tree that links a cluster's blocks. Each block shares about 1/fanout of its nodes with its parent.
_BLOCK_FANOUT = 8


@dataclass(frozen=True)
class NearDedupConfig:
    """Settings for near deduplication.

    Texts match if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `similarity`.
    A lower threshold needs an `index` with a larger radius per symbol, i.e. shorter chunks. `block_rows` and
    `block_shingles` are approximate limits on the nodes and shingles per block; they do not affect the result.
    """

    shingle_words: int = 5
    similarity: Fraction = Fraction(4, 5)
    index: MultiIndex = MultiIndex()
    block_rows: int = 256
    block_shingles: int = 500_000


def find_near_duplicates(
    documents: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, `n_shingles`, `component_id` and whether it `represents` its component.

    Matching documents are grouped into connected components. The smallest document id is the component id, and that
    document is the representative; if different texts share the id, one is chosen. Null ids sort last, so a component
    id is null only if all its ids are. Null, empty and blank texts never match, and texts are never truncated.
    Duplicate rows are all returned with the same result. Empty input gives empty output.
    """
    with IntermediateTables() as tables:
        texts = select_keyed_text(documents)
        sketched = texts.withColumn(
            "sketch",
            minhash_sketch("text", settings.shingle_words, settings.index.symbols),
        )
        sketches = tables.store("sketches", sketched.select(*DOCUMENT_KEY, "sketch.*"))
        # Materialize the generated ids before use so that task retries can't change them.
        nodes = tables.store(
            "nodes",
            _deduplicate_shingle_sets(sketches).withColumn(
                "node", monotonically_increasing_id()
            ),
        )

        components = connected_components(
            _build_similarity_edges(nodes, texts, settings, tables)
        )
        members = join_dimension(
            nodes, "node", components, "node", component="component"
        )
        members = members.select(
            "set_key", "first", coalesce("component", "node").alias("component")
        )
        representatives = tables.store(
            "leaders", members.groupBy("component").agg(F.min("first").alias("leader"))
        )
        set_representatives = tables.store(
            "led_sets",
            members.join(representatives, "component").select("set_key", "leader"),
        )
        assignments = sketches.join(set_representatives, "set_key", "left").selectExpr(
            *DOCUMENT_KEY,
            "n_shingles",
            "IF(n_shingles = 0, doc_id, leader.doc_id) AS component_id",
            "n_shingles = 0 OR (doc_id <=> leader.doc_id AND text_key = leader.text_key) AS represents",
        )
        return materialize(assignments)


def drop_near_duplicates(
    documents: DataFrame, settings: NearDedupConfig = NearDedupConfig()
) -> DataFrame:
    """Keep one row per `find_near_duplicates` component, the one with the smallest id."""
    return deduplicate_by_verdict(
        documents, find_near_duplicates(documents, settings), "represents"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with the key of its `first` document."""
    sort_key = struct(isnull("doc_id").alias("has_no_id"), *DOCUMENT_KEY)
    grouped = sketches.where("n_shingles > 0").groupBy(
        "set_key", "n_shingles", "signature"
    )
    return grouped.agg(F.min(sort_key).alias("first"))


def _build_similarity_edges(
    nodes: DataFrame,
    documents: DataFrame,
    settings: NearDedupConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Build edges that yield the same connected components as the full set of verified matches.

    Dense clusters are first connected block by block, in linear time. The join then skips pairs that are already
    connected, which avoids quadratic cost on very large clusters of near duplicates.
    """
    buckets = find_shared_buckets(nodes, settings.index)
    blocks = tables.store("blocks", _assign_blocks(nodes, buckets, settings, tables))
    node_keys = tables.store(
        "examples", blocks.select("node", "first.doc_id", "first.text_key")
    )
    texts = tables.store(
        "texts", filter_possible_matches(documents, node_keys, DOCUMENT_KEY).distinct()
    )

    def verify_groups(meetings: DataFrame) -> DataFrame:
        return _verify_candidates(
            tables.store("meetings", meetings.join(node_keys, "node")), texts, settings
        )

    initial_components = connected_components(
        verify_groups(_build_cross_block_groups(blocks))
    )
    with_components = join_dimension(
        blocks, "node", initial_components, "node", crowd="component"
    )
    labelled = tables.store(
        "labelled", with_components.withColumn("label", coalesce("crowd", "node"))
    )
    return verify_groups(
        find_candidate_groups(buckets, labelled, settings.index.radius)
    ).union(initial_components)


def _assign_blocks(
    nodes: DataFrame,
    buckets: DataFrame,
    settings: NearDedupConfig,
    tables: IntermediateTables,
) -> DataFrame:
    """Assign each bucketed node a blocking key (`home`, the smallest node it shares a bucket with) and a `block` in it."""
    bucket_minima = tables.store(
        "lowest", buckets.groupBy("bucket").agg(F.min("node").alias("home"))
    )
    blocking_keys = (
        buckets.join(bucket_minima, "bucket")
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    keyed_nodes = tables.store("housed", nodes.join(blocking_keys, "node"))
    blocks_needed = greatest(
        count("*") / settings.block_rows, F.sum("n_shingles") / settings.block_shingles
    )
    block_counts = tables.store(
        "sizes", keyed_nodes.groupBy("home").agg(ceil(blocks_needed).alias("parts"))
    )
    salted = keyed_nodes.join(block_counts, "home").withColumn(
        "part", pmod(xxhash64("node"), "parts")
    )
    return salted.withColumn("block", xxhash64("home", "part"))


def _build_cross_block_groups(blocks: DataFrame) -> DataFrame:
    """For blocking keys with multiple blocks, group each block with a sample of nodes from its child blocks."""
    part = col("part")
    is_sampled = pmod(F.hash("node"), _BLOCK_FANOUT) == 0
    target_parts = array_distinct(
        array(part, when(is_sampled, floor(part / _BLOCK_FANOUT)).otherwise(part))
    )
    memberships = blocks.where("parts > 1").select(
        "node", "home", explode(target_parts).alias("place")
    )
    target_block = xxhash64("home", "place")
    return memberships.select(
        target_block.alias("lower_block"), target_block.alias("higher_block"), "node"
    )


def _verify_candidates(
    meetings: DataFrame, texts: DataFrame, settings: NearDedupConfig
) -> DataFrame:
    """Join the candidate groups to their texts and return edges from matching nodes to their component roots."""
    candidate_texts = null_safe_join(
        meetings, filter_possible_matches(texts, meetings, DOCUMENT_KEY), DOCUMENT_KEY
    )
    link_groups = partial(_link_candidate_groups, settings)
    return map_groups(
        candidate_texts,
        ["lower_block", "higher_block"],
        link_groups,
        "source bigint, target bigint",
    )


def _link_candidate_groups(
    settings: NearDedupConfig, batch: pa.RecordBatch, meetings: list[slice]
) -> pa.RecordBatch:
    texts = batch["text"]
    nodes = batch["node"].to_numpy()
    shingle_sets = (
        shingles
        for chunk in iter_chunk_slices(texts)
        for shingles in build_shingle_sets(texts[chunk], settings.shingle_words)
    )
    roots = np.concatenate(
        [
            _find_component_roots(
                nodes[group],
                [next(shingle_sets) for _ in nodes[group]],
                settings.similarity,
            )
            for group in meetings
        ]
    )
    return pa.record_batch(
        {"source": nodes[nodes != roots], "target": roots[nodes != roots]}
    )


def _find_component_roots(
    nodes: np.ndarray, shingle_sets: list[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Return the smallest node in each node's component. Each set is compared with all earlier ones in one vectorized step."""
    vocabulary, codes = np.unique(np.concatenate(shingle_sets), return_inverse=True)
    encoded_sets = Ragged.of_lengths(
        codes, sizes := np.array([len(shingles) for shingles in shingle_sets])
    )
    roots = nodes.copy()
    in_current_set = np.zeros(len(vocabulary), bool)
    for i, shingles in enumerate(encoded_sets):
        in_current_set[shingles] = True
        intersections = np.add.reduceat(
            in_current_set[codes[: encoded_sets.offsets[i + 1]]],
            encoded_sets.offsets[: i + 1],
            dtype=np.int64,
        )
        in_current_set[shingles] = False
        unions = sizes[: i + 1] + sizes[i] - intersections
        matched_roots = roots[: i + 1][
            intersections * threshold.denominator >= unions * threshold.numerator
        ]
        if len(matched_roots) > 1:
            roots[np.isin(roots, matched_roots)] = matched_roots.min()
    return roots
