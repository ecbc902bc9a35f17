"""Word, line and character statistics for texts."""

import numpy as np
import pandas as pd
import pyarrow as pa

from claimsift.llm.arrays import lengths_to_run_ids
from claimsift.llm.words import Words, split_words, window_hashes

STATISTIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_digits",
]

_SYMBOLS = list(b"#*$%&|<>")
_CAPITALS = slice(ord("A"), ord("Z") + 1)
_DIGITS = slice(ord("0"), ord("9") + 1)
_CONTINUATION_BYTES = slice(0x80, 0xC0)
_REPEAT_WINDOW = 3


def compute_text_statistics(texts: pa.Array) -> list[np.ndarray]:
    """Compute the ``STATISTIC_COLUMNS`` for each text.

    Words are split on ASCII whitespace; a null text has no words.

    ``word_chars``      code points in words
    ``n_symbols``       characters among ``#*$%&|<>``
    ``n_lines``         non-blank lines
    ``n_dup_lines``     non-blank lines that duplicate an earlier line
    ``n_repeat_words``  words in any trigram that occurs more than once
    ``n_capitals``      characters A-Z
    ``n_digits``        characters 0-9
    """
    words = split_words(texts)
    byte_counts = np.empty((len(texts), 256), np.int64)
    n_lines, n_distinct_lines = np.empty((2, len(texts)), np.int64)
    for i, text in enumerate(np.split(words.data, words.offsets[1:])[:-1]):
        byte_counts[i] = np.bincount(text, minlength=256)
        lines = list(filter(bytes.strip, text.tobytes().split(b"\n")))
        n_lines[i], n_distinct_lines[i] = len(lines), len(set(lines))
    return [
        words.counts,
        _sum_per_text(words, words.lengths)
        - byte_counts[:, _CONTINUATION_BYTES].sum(axis=1),
        byte_counts[:, _SYMBOLS].sum(axis=1),
        n_lines - n_distinct_lines,
        _sum_per_text(words, _in_repeated_window(words)),
        n_lines,
        byte_counts[:, _CAPITALS].sum(axis=1),
        byte_counts[:, _DIGITS].sum(axis=1),
    ]


def _in_repeated_window(words: Words) -> np.ndarray:
    ngram_hashes = window_hashes(words.hashes(), _REPEAT_WINDOW)
    text_ids = lengths_to_run_ids(words.counts).view(np.uint64)
    starts = np.flatnonzero(
        text_ids[: len(ngram_hashes)] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    repeat_starts = starts[
        pd.Series(ngram_hashes[starts] + text_ids[starts])
        .duplicated(keep=False)
        .to_numpy()
    ]
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True
    return is_repeated


def _sum_per_text(words: Words, values: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(values)])[words.bounds])
