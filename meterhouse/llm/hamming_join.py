"""Hamming distance similarity join using multi-index hashing (Norouzi, Punjani and Fleet, 2012).

Signatures are strings of one-byte symbols, and their distance is the number of positions at which they differ.
Signatures are only compared if they share a `MultiIndex` probe, or *bucket*. Individual pairs are never materialized.
"""

import itertools
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_set,
    conv,
    explode,
    expr,
    flatten,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from meterhouse.llm.batches import map_groups
from meterhouse.operators.bloom import filter_possible_matches
from meterhouse.sources.scratch import IntermediateTables, materialize

# Target number of signatures per bucket slice. Each node is replicated once per slice of its bucket.
SLICE_ROWS = 2048

_DISTANCE_BATCH_SIZE = 32


@dataclass(frozen=True)
class MultiIndex:
    """Splits a signature into `chunks` of `chunk_symbols` symbols, each allowing up to `chunk_errors` mismatches.

    If no chunk matches, every chunk exceeds that limit. By the pigeonhole principle, signatures within `radius`
    therefore always have a matching chunk. The defaults give 100 symbols and a radius of 39. Signatures of sets with
    a Jaccard similarity of exactly 0.8 exceed that radius with probability 3e-6.
    """

    chunks: int = 20
    chunk_symbols: int = 5
    chunk_errors: int = 1

    def __post_init__(self) -> None:
        if not 0 <= self.chunk_errors < self.chunk_symbols <= 7:
            raise ValueError(
                "A chunk has at most 7 symbols, and fewer errors than symbols"
            )

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        return self.chunks * (self.chunk_errors + 1) - 1

    def probes(self, signatures: DataFrame) -> DataFrame:
        """Return one `bucket` per `node`, `signature` chunk and combination of masked positions."""
        positions = range(self.chunk_symbols)
        masks = [
            sum(
                0xFF << 8 * position
                for position in positions
                if position not in masked_positions
            )
            for masked_positions in itertools.combinations(positions, self.chunk_errors)
        ]
        starts = lit(list(range(1, self.symbols + 1, self.chunk_symbols)))
        chunk = conv(
            F.hex(substring("signature", col("start"), self.chunk_symbols)), 16, 10
        ).cast("bigint")
        return (
            signatures.select("node", "signature", explode(starts).alias("start"))
            .select("node", "start", chunk.alias("chunk"))
            .withColumn("mask", explode(lit(masks)))
            .select(
                xxhash64("start", "mask", col("chunk").bitwiseAND(col("mask"))).alias(
                    "bucket"
                ),
                "node",
            )
        )


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return (`bucket`, `node`) rows for buckets with multiple nodes. Any two nodes within the radius share a bucket.

    Near-duplicates share dozens of buckets, so buckets with identical node sets are deduplicated.
    """
    probes = index.probes(signatures)
    with IntermediateTables() as tables:
        shared = tables.store(
            "shared", probes.groupBy("bucket").count().where("count > 1").drop("count")
        )
        candidates = filter_possible_matches(probes, shared, ["bucket"])
        members = tables.store(
            "members", candidates.join(shared, "bucket", "left_semi")
        )
        fingerprints = members.groupBy("bucket").agg(
            expr("(min(node), bit_xor(xxhash64(node))) AS content")
        )
        deduplicated = tables.store(
            "distinct",
            fingerprints.groupBy("content").agg(F.min("bucket").alias("bucket")),
        )
        return materialize(members.join(deduplicated, "bucket", "left_semi"))


def find_candidate_groups(
    buckets: DataFrame, nodes: DataFrame, radius: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Group nodes by block pair so that every candidate pair is covered.

    Each row of `nodes` has a `signature`, a `block`, and a `label` identifying its known connected component. For
    every pair within `radius` with different labels, the result lists both as `node` under their `lower_block` and
    `higher_block`. A node therefore appears once per block in which it has neighbours, rather than once per
    neighbour.
    """
    with IntermediateTables() as tables:
        members = tables.store(
            "members",
            buckets.join(nodes.select("node", "signature", "block", "label"), "node"),
        )
        tiles = _replicate_to_tiles(
            members.join(
                tables.store("slices", _count_slices(members, slice_rows)), "bucket"
            )
        )
        matches = map_groups(
            tiles,
            ["bucket", "lower_slice", "higher_slice"],
            partial(_compare_tiles, radius),
            "lower_block bigint, higher_block bigint, nodes array<bigint>",
        )
        # The collected set is bounded because both the block sizes and the number of buckets per node are bounded.
        groups = matches.groupBy("lower_block", "higher_block").agg(
            collect_set("nodes").alias("lists")
        )
        return materialize(
            groups.withColumn("node", explode(array_distinct(flatten("lists")))).drop(
                "lists"
            )
        )


def _count_slices(members: DataFrame, slice_rows: int) -> DataFrame:
    """Compute the number of `slices` for each bucket with multiple labels.

    If the most frequent label fills more than one slice, it becomes the `main_label`. Its nodes need not be compared
    with each other, so they get dedicated slices, numbered after the `open_slices` that hold all other nodes.
    """
    counts = members.groupBy("bucket", "label").count()
    sizes = counts.groupBy("bucket").agg(
        F.sum("count").alias("size"), F.max(struct("count", "label")).alias("top")
    )
    is_main = col("top.count") > slice_rows
    main_size = when(is_main, col("top.count")).otherwise(0)
    open_slices = ceil((col("size") - main_size) / slice_rows)
    return sizes.where("top.count < size").select(
        "bucket",
        when(is_main, col("top.label")).alias("main_label"),
        open_slices.alias("open_slices"),
        (open_slices + ceil(main_size / slice_rows)).alias("slices"),
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each node to every tile containing its slice. A tile is a slice pair with at least one open slice."""
    hashed = xxhash64("node")
    slices = col("slices")
    open_slices = col("open_slices")
    is_main = col("label") == col("main_label")
    slice_id = when(
        is_main, open_slices + pmod(hashed, slices - open_slices)
    ).otherwise(pmod(hashed, open_slices))
    paired_slice_ids = sequence(
        lit(0), when(is_main, open_slices).otherwise(slices) - 1
    )
    return members.select(
        "*", slice_id.alias("slice"), explode(paired_slice_ids).alias("other")
    ).selectExpr(
        "bucket",
        "least(slice, other) AS lower_slice",
        "greatest(slice, other) AS higher_slice",
        "slice",
        "node",
        "signature",
        "block",
        "label",
    )


def _compare_tiles(
    radius: int, batch: pa.RecordBatch, tiles: list[slice]
) -> pa.RecordBatch:
    symbols = np.frombuffer(b"".join(batch["signature"].to_pylist()), np.uint8).reshape(
        len(batch), -1
    )
    node, block, label, slice_id = (
        batch[name].to_numpy() for name in ("node", "block", "label", "slice")
    )
    side_masks = [
        slice_id == batch[name].to_numpy() for name in ("lower_slice", "higher_slice")
    ]
    lower, higher, groups = [], [], []
    for tile in tiles:
        left, right = (tile.start + np.flatnonzero(mask[tile]) for mask in side_masks)
        is_match = (_hamming_distances(symbols[left], symbols[right]) <= radius) & (
            label[left, None] != label[right]
        )
        for left_block in set(block[left[is_match.any(axis=1)]].tolist()):
            left_mask = block[left] == left_block
            has_match = is_match[left_mask].any(axis=0)
            for right_block in set(block[right[has_match]].tolist()):
                right_mask = has_match & (block[right] == right_block)
                matched_left = left[left_mask][
                    is_match[left_mask][:, right_mask].any(axis=1)
                ]
                lower.append(min(left_block, right_block))
                higher.append(max(left_block, right_block))
                groups.append(np.union1d(node[matched_left], node[right[right_mask]]))
    columns = [
        pa.array(lower, pa.int64()),
        pa.array(higher, pa.int64()),
        pa.array(groups, pa.list_(pa.int64())),
    ]
    return pa.record_batch(columns, ["lower_block", "higher_block", "nodes"])


def _hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    batches = (
        left[start : start + _DISTANCE_BATCH_SIZE, None]
        for start in range(0, max(len(left), 1), _DISTANCE_BATCH_SIZE)
    )
    return np.concatenate(
        [(batch != right).sum(axis=2, dtype=np.uint16) for batch in batches]
    )
