"""Exact deduplication using Patricia tries of full texts, whose terminal nodes track a representative row.

Each map task first combines its own duplicates into local groups (identified by the `bundle` column), so a text that
makes up a third of the corpus is shuffled once per trie rather than once per row. Local groups are then partitioned
by length and content hash, and a second trie selects each text's representative. The hash is only used for routing:
two texts are equal if they end at the same node.
"""

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    length,
    monotonically_increasing_id,
    posexplode,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from meterhouse.llm.batches import iter_chunk_slices
from meterhouse.llm.documents import (
    DOCUMENT_KEY,
    select_keyed_text,
    deduplicate_by_verdict,
)
from meterhouse.llm.radix_trie import RadixTrie
from meterhouse.sources.scratch import IntermediateTables, materialize

WHITESPACE = b" \t\n\v\f\r"
MAX_TRIE_BYTES = 16 << 20

# Python object overhead per inserted row, excluding its text.
_ROW_OVERHEAD_BYTES = 500

# Trie keys are prefixed with this many bytes of the content hash, which identify a subtree.
_SUBTREE_PREFIX_BYTES = 2

# The first member of a local group is its representative row, and `chars` is that row's length.
_LOCAL_GROUP_SCHEMA = pa.schema(
    {
        "content": pa.binary(),
        "digest": pa.binary(),
        "chars": pa.int64(),
        "members": pa.list_(pa.struct(dict.fromkeys(DOCUMENT_KEY, pa.int64()))),
    }
)
_REPRESENTATIVE_SCHEMA = pa.schema(
    dict.fromkeys(["bundle", "owning_bundle", "keep_id", "group_size"], pa.int64())
)


@dataclass(slots=True)
class _DuplicateGroup:
    """The duplicates of one text and their current representative, which is always first in `entries`."""

    chars: int
    owner_id: int | None
    copies: int = 0
    entries: list = field(default_factory=list)

    def add(
        self, num_chars: int, doc_id: int | None, row_count: int, entry: object
    ) -> None:
        self.copies += row_count
        self.entries.append(entry)
        if (-num_chars, doc_id is None, doc_id or 0) < (
            -self.chars,
            self.owner_id is None,
            self.owner_id or 0,
        ):
            self.chars, self.owner_id = num_chars, doc_id
            self.entries[0], self.entries[-1] = entry, self.entries[0]


class _DedupTrie:
    """A trie that maps each text to a `_DuplicateGroup` and reports when it exceeds its memory limit."""

    def __init__(self, max_bytes: int):
        self._trie = RadixTrie()
        self._limit = max_bytes
        self._rows = 0

    @property
    def is_full(self) -> bool:
        return self._trie.label_bytes + self._rows * _ROW_OVERHEAD_BYTES > self._limit

    def add(
        self,
        key: bytes,
        num_chars: int,
        doc_id: int | None,
        row_count: int,
        entry: object,
    ) -> None:
        node = self._trie.insert(key)
        node.value = node.value or _DuplicateGroup(num_chars, doc_id)
        node.value.add(num_chars, doc_id, row_count, entry)
        self._rows += 1

    def spill(self) -> Iterator[tuple[bytes, _DuplicateGroup]]:
        self._rows = 0
        return self._trie.spill()


def find_exact_duplicates(
    documents_df: DataFrame,
    ignored_chars: bytes = WHITESPACE,
    trie_bytes: int = MAX_TRIE_BYTES,
) -> DataFrame:
    """Return each row's `DOCUMENT_KEY`, its group's `keep_id` and `group_size`, a `kept` flag and `text_sha256`.

    Texts are compared and hashed after removing the ASCII characters in `ignored_chars`. Each group keeps the longest
    original text, breaking ties by smallest ID with nulls last. Null texts are treated as empty. Duplicate rows are
    each counted and returned, and exactly one row per group is `kept`. A task holds up to `trie_bytes` plus one
    subtree in memory, though a longer text is still inserted in full. Empty input gives an empty result.
    """
    with IntermediateTables() as intermediates:
        local_groups_df = select_keyed_text(documents_df).mapInArrow(
            partial(_group_local_duplicates, ignored_chars, trie_bytes),
            from_arrow_schema(_LOCAL_GROUP_SCHEMA),
        )
        # Materialize the generated IDs before use so that task retries can't change them.
        local_groups_df = intermediates.store(
            "bundles",
            local_groups_df.withColumn("bundle", monotonically_increasing_id()),
        )
        representatives_df = (
            local_groups_df.selectExpr(
                "content",
                "digest",
                "chars",
                "members[0].doc_id AS doc_id",
                "size(members) AS copies",
                "bundle",
            )
            .repartition(length("content"), "digest")
            .withColumn("digest", substring("digest", 1, _SUBTREE_PREFIX_BYTES))
            .sortWithinPartitions("digest")
            .mapInArrow(
                partial(_select_representatives, trie_bytes),
                from_arrow_schema(_REPRESENTATIVE_SCHEMA),
            )
        )
        members_df = (
            local_groups_df.drop("content")
            .join(representatives_df, "bundle")
            .select("*", posexplode("members").alias("at", "row"))
        )
        verdicts_df = members_df.selectExpr(
            "row.*",
            "keep_id",
            "group_size",
            "bundle = owning_bundle AND at = 0 AS kept",
            "lower(hex(digest)) AS text_sha256",
        )
        return materialize(verdicts_df)


def drop_exact_duplicates(
    documents_df: DataFrame, ignored_chars: bytes = WHITESPACE
) -> DataFrame:
    """Keep the row `find_exact_duplicates` selects for each text. Ties on both ID and text are broken arbitrarily."""
    return deduplicate_by_verdict(
        documents_df, find_exact_duplicates(documents_df, ignored_chars), "kept"
    )


def _group_local_duplicates(
    ignored_chars: bytes, trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def flush_trie() -> pa.RecordBatch:
        rows = [
            (key, hashlib.sha256(key).digest(), group.chars, group.entries)
            for key, group in trie.spill()
        ]
        return _to_record_batch(rows, _LOCAL_GROUP_SCHEMA)

    trie = _DedupTrie(trie_bytes)
    for batch in batches:
        texts = batch["text"]
        columns = [
            texts.cast(pa.binary()),
            pc.utf8_length(texts),
            batch["doc_id"],
            batch["text_key"],
        ]
        for text, num_chars, doc_id, text_key in _rows(columns):
            trie.add(
                text.translate(None, ignored_chars),
                num_chars,
                doc_id,
                1,
                (doc_id, text_key),
            )
            if trie.is_full:
                yield flush_trie()
    yield flush_trie()


def _select_representatives(
    trie_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Select each text's representative across its local groups.

    Input is sorted by subtree, so completed subtrees can be flushed while Spark's sorter keeps the rest on disk.
    """

    def flush_trie() -> pa.RecordBatch:
        groups = (group for _, group in trie.spill())
        rows = [
            (local_group_id, group.entries[0], group.owner_id, group.copies)
            for group in groups
            for local_group_id in group.entries
        ]
        return _to_record_batch(rows, _REPRESENTATIVE_SCHEMA)

    trie = _DedupTrie(trie_bytes)
    local_groups = itertools.chain.from_iterable(
        _rows(batch.columns) for batch in batches
    )
    for _, subtree_rows in itertools.groupby(local_groups, lambda row: row[1]):
        for (
            content,
            hash_prefix,
            num_chars,
            doc_id,
            row_count,
            local_group_id,
        ) in subtree_rows:
            trie.add(
                hash_prefix + content, num_chars, doc_id, row_count, local_group_id
            )
        if trie.is_full:
            yield flush_trie()
    yield flush_trie()


def _rows(columns: list[pa.Array]) -> Iterator[tuple]:
    """Yield rows as Python tuples, converting one chunk at a time. The first column must contain the texts."""
    for chunk in iter_chunk_slices(columns[0]):
        yield from zip(*(column[chunk].to_pylist() for column in columns), strict=True)


def _to_record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))
