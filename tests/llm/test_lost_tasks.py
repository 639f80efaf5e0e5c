"""Operators that assign row ids within tasks must return complete results when each read task fails once."""

from meterhouse.llm.exact_dedup import find_exact_duplicates
from meterhouse.llm.packing import pack_sequences
from meterhouse.llm.tokenizing import load_default_vocabulary
from tests.llm.support import table
from tests.support import assert_rows
from tests.test_lost_tasks import inject_task_failure

ROWS = [(doc_id, "abc"[doc_id % 3]) for doc_id in range(30)]


def test_duplicate_groups_are_correct_after_task_retry(spark):
    result = find_exact_duplicates(inject_task_failure(table(spark, "documents", ROWS)))
    assert_rows(
        result.select("doc_id", "keep_id", "group_size"),
        [(doc_id, doc_id % 3, 10) for doc_id, _ in ROWS],
    )


def test_sequence_ids_are_contiguous_after_task_retry(spark):
    sequences = pack_sequences(
        inject_task_failure(table(spark, "documents", ROWS)), load_default_vocabulary()
    )
    assert_rows(sequences.select("sequence_id"), zip(range(30)))
