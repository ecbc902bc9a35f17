"""Multinomial logistic regression on a paragraph's binary word n-gram features, with a catch-all
class for paragraphs that match no known class."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import product
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa

from claimsift.llm.arrays import lengths_to_run_ids, run_start_mask, sorted_distinct
from claimsift.llm.fitting import Adam, softmax
from claimsift.llm.words import split_words, window_hashes

UNKNOWN = "unknown"

_STEPS, _RATE, _WEIGHT_DECAY = 120, 0.2, 2e-5
_HOLDOUT_INTERVAL = 5
_SCALES = np.geomspace(0.5, 2, 13)
_SHIFTS = np.linspace(-3, 3, 13)


def word_ngrams(
    texts: pa.Array, ngram_sizes: Sequence[int] = (1, 2)
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of each n-gram. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased."""
    words = split_words(texts, fold_case=True, in_word=_is_letter_or_digit)
    hashes = words.hashes()
    text_indices = lengths_to_run_ids(words.counts)
    results = []
    for n in ngram_sizes:
        ngrams = window_hashes(hashes, n)
        in_same_text = text_indices[: len(ngrams)] == text_indices[n - 1 :]
        results.append(
            (text_indices[: len(ngrams)][in_same_text], ngrams[in_same_text])
        )
    return tuple(map(np.concatenate, zip(*results)))


@dataclass(frozen=True)
class ParagraphClassifier:
    """``weights`` has one row per n-gram in ``vocabulary`` and one column per entry in
    ``classes``. The first class is ``UNKNOWN``."""

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def train(cls, texts: Sequence[str], labels: Sequence[str]) -> Self:
        """Fit on 80% of the examples and calibrate probabilities on the holdout set, by choosing
        one scale for all logits and a shift for the ``UNKNOWN`` logit.

        The vocabulary contains the n-grams seen at least twice in training examples of known
        classes, so out-of-vocabulary text has no effect, regardless of its length.
        """
        classes = [UNKNOWN, *sorted(set(labels) - {UNKNOWN})]
        texts = pa.array(texts, pa.string())
        targets = np.array(list(map(classes.index, labels)), int)
        is_holdout = (
            np.random.default_rng(0).permutation(len(texts)) % _HOLDOUT_INTERVAL == 1
        )
        ngrams, counts = np.unique(
            word_ngrams(texts.filter(~is_holdout & (targets > 0)))[1],
            return_counts=True,
        )
        vocabulary = ngrams[counts > 1]
        model = cls(
            classes,
            vocabulary,
            np.zeros((len(vocabulary), len(classes))),
            np.zeros(len(classes)),
        )
        model._fit(texts.filter(~is_holdout), targets[~is_holdout])
        return model._calibrated(texts.filter(is_holdout), targets[is_holdout])

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the class probabilities for each text."""
        return softmax(self._scores(*self._features(texts), len(texts)))

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.vocabulary)

    def _features(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the COO indices of the binary text-by-n-gram matrix, sorted by row."""
        text_indices, ngrams = word_ngrams(texts)
        columns = self._index.get_indexer(ngrams)
        packed_indices = sorted_distinct((text_indices << 32 | columns)[columns >= 0])
        return packed_indices >> 32, packed_indices & 0xFFFFFFFF

    def _scores(self, rows: np.ndarray, columns: np.ndarray, n_rows: int) -> np.ndarray:
        return _sparse_dense_matmul(rows, columns, self.weights, n_rows) + self.bias

    def _fit(self, texts: pa.Array, targets: np.ndarray) -> None:
        rows, columns = self._features(texts)
        column_order = np.argsort(columns, kind="stable")
        transposed = columns[column_order], rows[column_order]
        optimizer = Adam({"weights": self.weights, "bias": self.bias})
        for _ in range(_STEPS):
            grad_logits = softmax(self._scores(rows, columns, len(texts)))
            grad_logits[np.arange(len(texts)), targets] -= 1
            grad_logits /= max(len(texts), 1)
            grad_weights = _sparse_dense_matmul(
                *transposed, grad_logits, len(self.weights)
            )
            grad_weights += _WEIGHT_DECAY * self.weights
            optimizer.step(
                {"weights": grad_weights, "bias": grad_logits.sum(axis=0)}, _RATE
            )

    def _calibrated(self, texts: pa.Array, targets: np.ndarray) -> Self:
        logits = self._scores(*self._features(texts), len(texts))
        unknown_one_hot = np.eye(len(self.bias))[0]

        def loss(params: tuple[float, float]) -> float:
            scale, shift = params
            likelihoods = softmax(scale * logits + shift * unknown_one_hot)[
                np.arange(len(texts)), targets
            ]
            # The prior keeps the logits close to their fitted values when there are few examples.
            return (
                np.log(scale) ** 2 + shift**2 / 10 - np.log(likelihoods + 1e-12).sum()
            )

        scale, shift = min(product(_SCALES, _SHIFTS), key=loss)
        return replace(
            self,
            weights=scale * self.weights,
            bias=scale * self.bias + shift * unknown_one_hot,
        )


def _sparse_dense_matmul(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, n_rows: int
) -> np.ndarray:
    """Multiply a sparse binary matrix, given as COO indices sorted by row, by ``dense``."""
    row_starts = np.flatnonzero(run_start_mask(rows))
    result = np.zeros((n_rows, dense.shape[1]))
    result[rows[row_starts]] = np.add.reduceat(
        dense.T.take(columns, axis=1), row_starts, axis=1
    ).T
    return result


def _is_letter_or_digit(data: np.ndarray) -> np.ndarray:
    return (
        (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
        | (data > 127)
    )
