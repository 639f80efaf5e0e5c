import hashlib
from collections import Counter

import duckdb
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm import exact_dedup, queries
from meterhouse.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from meterhouse.llm.radix_trie import RadixTrie
from tests.llm.support import table
from tests.support import assert_rows, collect_tuples


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=6).map(str.encode)))
def test_trie_distinguishes_keys_and_stores_each_prefix_once(keys):
    trie = RadixTrie()
    for key in keys:
        node = trie.insert(key)
        node.value = (node.value or 0) + 1
    assert trie.label_bytes == len(
        {key[: length + 1] for key in keys for length in range(len(key))}
    )
    assert sorted(trie.spill()) == sorted(Counter(keys).items())
    assert not list(trie.spill())


def test_exact_duplicates_match_reference_sql(spark, medium_data):
    connection = duckdb.connect()
    connection.read_parquet(f"{medium_data}/documents.parquet").create_view("documents")
    assert_rows(
        queries.exact_copies(spark, medium_data),
        connection.sql(queries.EXACT_DUPLICATES_SQL).fetchall(),
    )


def test_handles_edge_case_rows(spark, long_text):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    blank_rows = [(1, None), (2, ""), (3, " \t\n")]
    tied_rows = [(None, "a b"), (5, "a\nb"), (4, "a\x0bb"), (4, "a\x0bb"), (0, "ab")]
    other_rows = [
        (4, "a\xa0b"),
        (None, "no id"),
        (7, long_text),
        (8, long_text + " "),
        (9, long_text + "."),
    ]
    normalised_text = long_text.replace(" ", "")
    assert_rows(
        find_exact_duplicates(
            table(spark, "documents", blank_rows + tied_rows + other_rows)
        ).drop("text_key"),
        [
            *((doc_id, 3, 3, doc_id == 3, digest("")) for doc_id in (1, 2, 3)),
            *((doc_id, 4, 5, False, digest("ab")) for doc_id in (None, 5, 4, 0)),
            (4, 4, 5, True, digest("ab")),
            (4, 4, 1, True, digest("a\xa0b")),
            (None, None, 1, True, digest("noid")),
            *(
                (doc_id, 8, 2, doc_id == 8, digest(normalised_text))
                for doc_id in (7, 8)
            ),
            (9, 9, 1, True, digest(normalised_text + ".")),
        ],
    )


def test_handles_hot_key_and_frequent_trie_spills(spark, many_small_tasks):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 150}")
        for doc_id in range(600)
    ]
    sizes = Counter(text for _, text in rows)
    keep_ids = {text: doc_id for doc_id, text in reversed(rows)}
    result = find_exact_duplicates(table(spark, "documents", rows), trie_bytes=2000)
    assert_rows(
        result.select("doc_id", "keep_id", "group_size"),
        [(i, keep_ids[text], sizes[text]) for i, text in rows],
    )


def test_hash_collisions_are_resolved_by_comparing_bytes():
    columns = {
        "content": [b"ab", b"ba", b"ab"],
        "digest": [b"00"] * 3,
        "chars": [2] * 3,
        "doc_id": [3, 2, 1],
    }
    batch = pa.record_batch(columns | {"copies": [1] * 3, "bundle": [30, 20, 10]})
    representatives = pa.Table.from_batches(
        exact_dedup._select_representatives(0, [batch[:1], batch[1:]])
    )
    assert sorted(collect_tuples(representatives)) == [
        (10, 10, 1, 2),
        (20, 20, 2, 1),
        (30, 10, 1, 2),
    ]


def test_deduplication_keeps_one_unchanged_row_per_text(spark):
    expected_rows = [(1, "a", "en"), (1, "b", "de"), (None, "c"), (3, None)]
    duplicate_rows = [(1, "a", "en"), (2, "a", "fr"), (None, "c"), (None, "b"), (4, "")]
    deduplicated = drop_exact_duplicates(
        table(spark, "documents", expected_rows + duplicate_rows)
    )
    assert deduplicated.dtypes == table(spark, "documents", []).dtypes
    assert_rows(deduplicated, collect_tuples(table(spark, "documents", expected_rows)))


def test_empty_input_returns_no_rows(spark, no_data):
    assert queries.exact_copies(spark, no_data).collect() == []
