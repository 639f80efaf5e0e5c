"""Test the vectorised word and shingle functions against pure Python reference implementations."""

import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from meterhouse.llm.batches import CHUNK_BYTES, iter_chunk_slices
from meterhouse.llm.minhash import build_shingle_sets, compute_signatures
from meterhouse.llm.words import hash_alphanumeric_tokens, split_words
from tests.llm.brute_force import shingle_set
from tests.llm.support import replace_random_words, make_random_text

TEXTS = st.lists(st.text("abA É\t\n\x0b\x1c\xa0.", max_size=40), min_size=1, max_size=6)


@settings(deadline=None)
@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    codes, vocabulary = split_words(pa.array(["sliced away", *texts])[1:])
    assert [vocabulary.take(row).to_pylist() for row in codes] == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]


@settings(deadline=None)
@given(TEXTS)
def test_shingle_hashing_preserves_intersection_sizes(texts):
    hashed_sets = [set(row) for row in build_shingle_sets(pa.array(texts), 5)]
    reference_sets = list(map(shingle_set, texts))
    assert [len(left & right) for left in hashed_sets for right in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


def test_token_hashes_ignore_unicode_case_and_punctuation():
    raw_hashes, normalized_hashes, punctuation_hashes = hash_alphanumeric_tokens(
        pa.array(["“Ünder—the 3 ДОМ’s”!", "ünder the 3 дом s", "?! …"])
    )
    assert raw_hashes.tolist() == normalized_hashes.tolist() and (
        len(raw_hashes),
        len(punctuation_hashes),
    ) == (5, 0)


def test_minhash_signatures_estimate_jaccard_similarity():
    errors = []
    for seed in range(200):
        texts = [
            text := make_random_text(300, seed),
            replace_random_words(text, 5, seed),
        ]
        left_set, right_set = map(shingle_set, texts)
        left_signature, right_signature = compute_signatures(
            build_shingle_sets(pa.array(texts), 5), 96
        )
        errors.append(
            (left_signature == right_signature).mean()
            - len(left_set & right_set) / len(left_set | right_set)
        )
    assert abs(sum(errors) / 200) < 0.01
    assert sum(error**2 for error in errors) / 200 < 1.3 * 0.85 * 0.15 / 96


def test_chunking_keeps_every_text_intact():
    texts = pa.array(["a", "b" * CHUNK_BYTES, "", "c" * (2 * CHUNK_BYTES), "d"])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts)
    ]
    assert len(chunks) == 3 and sum(chunks, []) == texts.to_pylist()
