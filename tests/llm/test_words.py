"""Test vectorized word splitting, hashing and counting against pure Python references."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from claimsift.llm.shingles import shingle_sets
from claimsift.llm.tasks import chunk_batches, slice_by_weight
from claimsift.llm.text_statistics import compute_text_statistics
from claimsift.llm.words import split_words
from tests.llm.corpora import reference_split_words, make_prose

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\r",
    "\x0b",
    "\x00",
    "\x1c",
    " ",
    "a",
    "A",
    "b ",
    "É",
    "é",
    "#",
    "7",
    "x" * 23,
]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
    min_size=1,
)


def counted_by_hand(text):
    words = reference_split_words(text)
    lines = [line for line in (text or "").split("\n") if reference_split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    characters = "".join(words)
    return (
        len(words),
        len(characters),
        sum(character in "#*$%&|<>" for character in characters),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
        sum("A" <= character <= "Z" for character in characters),
        sum("0" <= character <= "9" for character in characters),
    )


@given(TEXTS, st.booleans())
@settings(deadline=None, database=None)
def test_hashes_are_equal_iff_words_are_equal(texts, fold_case):
    words = split_words(pa.array(texts, pa.string()), fold_case)
    expected = [reference_split_words(text, fold_case) for text in texts]
    tokens = [word.decode() for word in words.spelled(np.arange(len(words.starts)))]
    assert words.counts.tolist() == list(map(len, expected)) and tokens == sum(
        expected, []
    )
    hashes = words.hashes().tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


def test_split_words_respects_chunk_offsets():
    texts = [make_prose(40, seed) for seed in range(50)]
    chunks = list(chunk_batches([pa.record_batch({"text": texts})], chunk_bytes=2000))
    words_by_chunk = [split_words(chunk["text"], fold_case=True) for chunk in chunks]
    tokens = [
        word.decode()
        for words in words_by_chunk
        for word in words.spelled(np.arange(len(words.starts)))
    ]
    assert len(chunks) > 3 and tokens == reference_split_words(
        " ".join(texts), fold_case=True
    )


def test_slice_by_weight_isolates_oversized_item():
    assert [
        (part.start, part.stop)
        for part in slice_by_weight(np.array([1, 2, 9, 0, 3, 1]), 3)
    ] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@given(TEXTS)
@example(["a b c a", "b c a b c"])
@settings(deadline=None, database=None)
def test_text_statistics_match_reference(texts):
    stats = compute_text_statistics(pa.array(texts, pa.string()))
    assert list(zip(*stats)) == list(map(counted_by_hand, texts))


def test_short_text_has_one_shingle_and_empty_text_has_none():
    texts = ["a b c d e a b c d e", "A  b\tc", "a b c", "c b a", "a b c d e", " ", None]
    sets = [set(shingles) for shingles in shingle_sets(pa.array(texts), 5)]
    assert list(map(len, sets)) == [5, 1, 1, 1, 1, 0, 0]
    assert sets[1] == sets[2] != sets[3] and sets[4] < sets[0]
