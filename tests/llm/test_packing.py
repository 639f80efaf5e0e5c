import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from meterhouse.llm import queries
from meterhouse.llm.packing import decompose_lengths, pack_sequences, write_buckets
from meterhouse.llm.tokenizing import Encoder, Vocabulary, load_default_vocabulary
from tests.llm.support import make_random_text, read_stored_rows, table

FRAGMENTS = [*" \n\x0b\x1c\x85\xa0'sAİΣé\u0301.,!7中🚕", "'ll", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(load_default_vocabulary().definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load_default_vocabulary())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1, max_size=4)
)
def test_per_word_tokenization_matches_full_text_tokenization(encoder, ids_of, texts):
    assert [row.tolist() for row in encoder.encode(pa.array(texts))] == list(
        map(ids_of, texts)
    )


def test_whitespace_preserving_tokenizer_encodes_full_text():
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=50256)
    (ids,) = Encoder(vocabulary).encode(pa.array(["Two  words\n"]))
    assert (
        Tokenizer.from_str(vocabulary.definition).decode(ids.tolist()) == "Two  words\n"
        and ids[-1] == 50256
    )


def test_lengths_decompose_into_powers_of_two():
    lengths = [
        row.tolist() for row in decompose_lengths(np.array([1, 4096, 5000, 8193]), 4096)
    ]
    assert lengths == [[1], [4096], [4096, 512, 256, 128, 8], [4096, 4096, 1]]


def test_packed_sequences_cover_every_token_exactly_once(spark, small_data, ids_of):
    sequences = (
        queries.packed_sequences(spark, small_data).orderBy("doc_id", "start").collect()
    )
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text, *_ in read_stored_rows(small_data, "documents")
    }
    covered = Counter()
    for sequence in sequences:
        token_ids = tokens_by_doc[sequence.doc_id]
        assert (sequence.start, sequence.doc_tokens, sequence.offset) == (
            covered[sequence.doc_id],
            len(token_ids),
            0,
        )
        assert sequence.ids_crc32 == zlib.crc32(
            token_ids[sequence.start : sequence.start + sequence.length]
        )
        assert sequence.length.bit_count() == 1 and sequence.length <= 4096
        covered[sequence.doc_id] += sequence.length
    assert covered == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_edge_case_documents_round_trip_through_buckets(
    spark, tmp_path, ids_of, many_small_tasks
):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, "a long text " * 400_000),
    ]
    rows += [(doc_id, make_random_text(doc_id, doc_id)) for doc_id in range(10, 90)]
    write_buckets(
        pack_sequences(table(spark, "documents", rows), load_default_vocabulary(), 256),
        f"{tmp_path}/packed",
    )
    sequences = (
        spark.read.parquet(f"{tmp_path}/packed").orderBy("sequence_id").collect()
    )

    restored = defaultdict(list)
    for sequence in sorted(sequences, key=lambda sequence: sequence.start):
        restored[sequence.doc_id] += np.frombuffer(sequence.ids, "<u4").tolist()
    assert restored.pop(4) == ids_of("a long text")[:-1] * 400_000 + [2]
    assert restored == {
        doc_id: ids_of(text) * (1 + (doc_id == 3))
        for doc_id, text in rows
        if doc_id != 4
    }

    length_counts = Counter()
    for index, sequence in enumerate(sequences):
        assert (sequence.sequence_id, sequence.batch) == (
            index,
            length_counts[sequence.length] * sequence.length // 256,
        )
        length_counts[sequence.length] += 1
    assert [sequence.length for sequence in sequences] == sorted(
        length_counts.elements(), reverse=True
    )


def test_packing_handles_empty_input_and_rejects_invalid_length(spark, no_data):
    assert queries.packed_sequences(spark, no_data).collect() == []
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(table(spark, "documents", []), load_default_vocabulary(), 1000)
