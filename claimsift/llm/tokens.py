"""Encode texts as token ids using the ``tokenizers`` library.

If the tokenizer encodes words independently, each worker encodes a word once and caches its ids.
Most words in a text are cache hits, so this is several times faster.
"""

import os
import uuid
from dataclasses import replace
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimsift.llm.arrays import lengths_to_offsets, find_sorted_indices, concat_ranges
from claimsift.llm.tasks import worker_cache
from claimsift.llm.words import Words, split_words

# Token ids in binary columns are little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_REMEMBERED_IDS = 8_000_000
_WORDS_PER_CALL = 32
_PROBE_TEXT = (
    " It's  3.14,\tNo. so, on.\r\n7 \u0301e 'll\x0b(ΟΔΟΣ) -- \x0c日本 語\n\nend "
)


def resolve_tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """Return the path of a tokenizer file in the ``$TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Tokenizes texts on executors. Only the driver needs access to the tokenizer file."""

    def __init__(self, spark: SparkSession, tokenizer_path: str, end_id: int):
        definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._definition = spark.sparkContext.broadcast(definition)
        self._job = uuid.uuid4().hex
        self._end_id = end_id

    @property
    def largest_id(self) -> int:
        """The largest id that ``encode`` can return."""
        return max(self._end_id, *self._vocabulary().tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and per-text offsets.

        No other special tokens are added, nothing is truncated, and null is treated as empty text.
        """
        ids, offsets = self._vocabulary().encode(texts)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _vocabulary(self) -> "_Vocabulary":
        if worker_cache.get("encoder") != self._job:
            worker_cache.update(
                encoder=self._job, vocabulary=_Vocabulary(self._definition.value)
            )
        return worker_cache["vocabulary"]


class _Vocabulary:
    """A tokenizer with a cache of token ids per word, sorted by word hash."""

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()
        added = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        probe = pa.array([_PROBE_TEXT + " ".join(added)])
        self._words_are_independent = np.array_equal(
            self._whole(probe)[0], self._by_word(probe)[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return (
            self._by_word(texts) if self._words_are_independent else self._whole(texts)
        )

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_list = texts.fill_null("").to_pylist()
        encoded = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in text_list
        ]
        return np.fromiter(chain.from_iterable(encoded), ID_TYPE), lengths_to_offsets(
            list(map(len, encoded))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if len(self._ids) + len(self._hashes) > _REMEMBERED_IDS:
            self._forget()
        words = _split_trailing_punctuation(split_words(texts))
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        word_indices = np.empty(len(hashes), np.int64)
        word_indices[codes] = np.arange(len(codes))
        is_cache_miss = find_sorted_indices(self._hashes, hashes) < 0
        self._learn(hashes[is_cache_miss], words.spelled(word_indices[is_cache_miss]))
        cache_indices = np.searchsorted(self._hashes, hashes)
        starts = self._starts[cache_indices][codes]
        lengths = self._lengths[cache_indices][codes]
        return (
            self._ids[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids, offsets = self._each([word.decode(errors="replace") for word in words])
        insert_indices = np.searchsorted(self._hashes, hashes)
        self._hashes = np.insert(self._hashes, insert_indices, hashes)
        self._starts = np.insert(
            self._starts, insert_indices, len(self._ids) + offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, insert_indices, np.diff(offsets))
        self._ids = np.concatenate([self._ids, ids])

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, ID_TYPE)

    def _each(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-word offsets, batching words to amortize call overhead."""
        word_starts = lengths_to_offsets([len(word) + 1 for word in words])
        ids, token_starts, counts = [], [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            text = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self.tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_starts += [start for start, _ in encoding.offsets]
            counts.append(len(encoding))
        token_starts = np.array(token_starts, np.int64) + np.repeat(
            word_starts[:-1:_WORDS_PER_CALL], counts
        )
        word_indices = np.searchsorted(word_starts, token_starts, "right") - 1
        return np.array(ids, ID_TYPE), lengths_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        )


def _split_trailing_punctuation(words: Words) -> Words:
    """Split a trailing period or comma after a-z into its own word to reduce cache misses."""
    last_indices = words.starts + words.lengths - 1
    last = words.data[last_indices]
    previous = words.data[last_indices - 1]
    should_split = ((last == ord(".")) | (last == ord(","))) & (
        previous - np.uint8(ord("a")) < 26
    )
    insert_indices = np.flatnonzero(should_split) + 1
    starts = np.insert(words.starts, insert_indices, last_indices[should_split])
    lengths = np.insert(words.lengths - should_split, insert_indices, 1)
    bounds = np.searchsorted(starts, words.offsets)
    return replace(words, starts=starts, lengths=lengths, bounds=bounds)
