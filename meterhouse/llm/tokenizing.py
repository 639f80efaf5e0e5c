"""Batch tokenization using a vocabulary file from the `tokenizers` library."""

import itertools
import os
from array import array
from bisect import bisect_left
from dataclasses import dataclass, field
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from meterhouse.llm.batches import Ragged
from meterhouse.llm.words import split_words

TOKEN_DTYPE = np.dtype("<u4")

# A cache of this many words uses about 80 MB.
_WORD_CACHE_SIZE = 500_000
_WORDS_PER_CALL = 64
# Splitting off trailing punctuation greatly improves the cache hit rate. Special tokens end in other characters.
_TRAILING_PUNCTUATION_PATTERN = r'([A-Za-zÀ-ÖØ-öø-ÿ])([!"#$%&()*+,./:;=?@-]+)$'


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON `definition` and its end-of-document token ID.

    Set `word_by_word` if the tokenizer drops whitespace, splits punctuation from letters and passes a-z to its
    model unchanged. A word's tokens are then independent of context, so each distinct word is tokenized only
    once, which is several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    word_by_word: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        word_by_word: bool = False,
        folder: str | None = None,
    ) -> Self:
        """Load a tokenizer file from `folder` (default: TOKENIZER_DIR). Executors do not need a copy of the file."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id, word_by_word)


def load_default_vocabulary(folder: str | None = None) -> Vocabulary:
    """Load the lowercase BPE vocabulary with end-of-word markers used to pack the corpus. ID 2 ends a document."""
    return Vocabulary.load(
        "word_bpe_49k.json", end_id=2, word_by_word=True, folder=folder
    )


class Encoder:
    """Tokenizes text with a `Vocabulary` within a single Spark task."""

    def __init__(self, vocabulary: Vocabulary):
        # Disable tokenizer parallelism because Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text with the end-of-document ID appended."""
        token_ids = (
            self._encode_by_word(texts)
            if self._vocabulary.word_by_word
            else self._encode_whole(texts)
        )
        terminated_ids = np.insert(
            token_ids.values.astype(TOKEN_DTYPE, copy=False),
            token_ids.offsets[1:],
            self._vocabulary.end_id,
        )
        return Ragged.of_lengths(terminated_ids, token_ids.lengths + 1)

    def _encode_whole(self, texts: pa.Array) -> Ragged:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return _unpack_token_ids(
            [array("I", encoding.ids).tobytes() for encoding in encodings]
        )

    def _encode_by_word(self, texts: pa.Array) -> Ragged:
        word_indices, raw_words = split_words(texts)
        part_indices, distinct_parts = split_words(
            pc.replace_substring_regex(
                raw_words, _TRAILING_PUNCTUATION_PATTERN, r"\1 \2"
            )
        )
        if len(self._known) > _WORD_CACHE_SIZE:
            self._known.clear()
        words = distinct_parts.to_numpy(False).tolist()
        self._learn([word for word in words if word not in self._known])
        return word_indices.expand(
            part_indices.expand(
                _unpack_token_ids([self._known[word] for word in words])
            )
        )

    def _learn(self, words: list[str]) -> None:
        """Tokenize and cache words. Plain a-z words skip normalisation and splitting, which cost more than the model."""
        model, remaining_words = self._tokenizer.model, []
        for word in words:
            if word.isascii() and word.isalpha() and word.islower():
                self._known[word] = array(
                    "I", [token.id for token in model.tokenize(word)]
                ).tobytes()
            else:
                remaining_words.append(word)
        for batch in itertools.batched(remaining_words, _WORDS_PER_CALL):
            self._learn_together(batch)

    def _learn_together(self, words: tuple[str, ...]) -> None:
        """Tokenize words in one call, which halves the per-word cost, then split and cache the IDs by word."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        token_ids = array("I", encoding.ids)
        token_starts = [start for start, _ in encoding.offsets]
        start_index = next_word_offset = 0
        for word in words:
            next_word_offset += len(word) + 1
            end_index = bisect_left(token_starts, next_word_offset, start_index)
            self._known[word], start_index = (
                token_ids[start_index:end_index].tobytes(),
                end_index,
            )


def _unpack_token_ids(packed_ids: list[bytes]) -> Ragged:
    lengths = np.fromiter(map(len, packed_ids), np.int64) // TOKEN_DTYPE.itemsize
    return Ragged.of_lengths(np.frombuffer(b"".join(packed_ids), np.uint32), lengths)
