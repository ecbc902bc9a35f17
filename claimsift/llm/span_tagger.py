"""Character-level span tagging with a BiLSTM-CRF (Lample et al., 2016).

Texts are split into overlapping windows, so that texts of any length fit fixed-shape batches. Each
character is scored in the window where it has context on both sides. Viterbi decoding then finds
the best tag sequence for the whole text, so a span may cross any number of windows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from claimsift.llm import crf
from claimsift.llm.arrays import lengths_to_offsets
from claimsift.llm.fitting import Adam, softmax
from claimsift.llm.lstm import BiLstm

# Each ASCII character has its own ID, and all other characters share one. NUL is used for padding.
_VOCAB_SIZE = 129

_WINDOW_CORE, _WINDOW_MARGIN = 384, 24
_WINDOWS_PER_BATCH = 384
_TRAINING_LENGTH, _TRAINING_BATCH = 72, 48

# With small transition scores and confident emissions, few positions need Viterbi decoding.
_MAX_TRANSITION_SCORE = 1.0


class Span(NamedTuple):
    """A labelled range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


Example = tuple[str, Sequence[Span]]


@dataclass(frozen=True)
class SpanTagger:
    """A BIO tagger: tag 0 is O; ``2k + 1`` and ``2k + 2`` are the B and I tags of ``kinds[k]``."""

    kinds: list[str]
    network: BiLstm
    transitions: np.ndarray

    @classmethod
    def train(
        cls, examples: Sequence[Example], hidden_size: int = 12, steps: int = 500
    ) -> Self:
        """Train on texts with labelled spans, minimizing CRF loss plus per-tag cross-entropy.

        Each step samples windows of the examples, many around a span. Training is deterministic.
        """
        rng = np.random.default_rng(0)
        kinds = sorted({span.kind for _, spans in examples for span in spans})
        n_tags = 2 * len(kinds) + 1
        network = BiLstm.untrained(_VOCAB_SIZE, 8, hidden_size, n_tags, rng)
        for row, predicate in enumerate(
            (str.isdigit, str.islower, str.isupper, str.isspace)
        ):
            network.embedding[row, :-1] = [
                2 * predicate(chr(code)) - 0.5 for code in range(_VOCAB_SIZE - 1)
            ]
        transitions = np.zeros((n_tags, n_tags), np.float32)
        optimizer = Adam(vars(network) | {"transitions": transitions})
        for step, (char_ids, tags) in zip(
            range(steps), _training_batches(examples, kinds, rng)
        ):
            traces = []
            scores = network.scores(char_ids, traces)
            score_grads, transition_grads = crf.nll_gradients(scores, transitions, tags)
            score_grads += softmax(scores, axis=1) - (
                tags[:, None] == np.arange(n_tags)[:, None]
            )
            gradients = network.gradients(char_ids, traces, score_grads) | {
                "transitions": transition_grads
            }
            grad_scale = 1 + np.sqrt(
                sum(np.square(grad).sum() for grad in gradients.values())
            )
            learning_rate = 0.03 * min(1, 2 * (1 - step / steps))
            optimizer.step(
                {name: grad / grad_scale for name, grad in gradients.items()},
                learning_rate,
            )
            transitions.clip(
                -_MAX_TRANSITION_SCORE, _MAX_TRANSITION_SCORE, out=transitions
            )
        return cls(kinds, network, transitions)

    def spans(self, texts: Sequence[str]) -> list[list[Span]]:
        """Predict the spans of each full text, independently of the other texts in the batch."""
        # Pad each text to a whole number of windows, leaving room for the next text's margin.
        n_windows = [(len(text) + _WINDOW_MARGIN) // _WINDOW_CORE + 1 for text in texts]
        padded = (
            text.ljust(count * _WINDOW_CORE, "\0")
            for text, count in zip(texts, n_windows)
        )
        positions, scores = self._undecided(_encode_chars("".join(padded)))
        offsets = lengths_to_offsets(n_windows) * _WINDOW_CORE
        text_ids = np.searchsorted(offsets, positions, "right") - 1
        in_text = (
            positions - offsets[text_ids]
            < np.array([len(text) for text in texts], int)[text_ids]
        )
        positions = positions[in_text]
        scores = scores[in_text]
        text_ids = text_ids[in_text]

        is_segment_start = np.diff(positions, prepend=-2) > 1
        segment_lengths = np.diff(
            np.flatnonzero(is_segment_start), append=len(positions)
        )
        tags = crf.viterbi_decode(
            scores, segment_lengths, self.transitions.astype(float)
        ).astype(int)
        kind_ids = (tags - 1) // 2
        run_starts = np.flatnonzero(
            is_segment_start | (tags % 2 == 1) | (np.diff(kind_ids, prepend=-1) != 0)
        )
        spans_by_text = [[] for _ in texts]
        for run_start, length in zip(
            run_starts, np.diff(run_starts, append=len(tags)).tolist()
        ):
            if tags[run_start]:
                start = int(positions[run_start] - offsets[text_ids[run_start]])
                spans_by_text[text_ids[run_start]].append(
                    Span(self.kinds[kind_ids[run_start]], start, start + length)
                )
        return spans_by_text

    def _undecided(self, char_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions that emission scores alone cannot prune as O, and their scores."""
        pruning_margin = crf.viterbi_pruning_margin(self.transitions)
        padded = np.pad(char_ids, _WINDOW_MARGIN)
        char_offsets = np.arange(_WINDOW_CORE + 2 * _WINDOW_MARGIN)[:, None]
        window_starts = np.arange(0, len(char_ids), _WINDOW_CORE)
        positions = [np.empty(0, int)]
        scores = [np.empty((0, len(self.transitions)), np.float32)]
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            core_scores = self.network.scores(padded[starts + char_offsets])[
                _WINDOW_MARGIN:-_WINDOW_MARGIN
            ]
            best_span_score = core_scores[:, 1:].max(axis=1, initial=-np.inf)
            window, offset = np.nonzero(
                (best_span_score + pruning_margin >= core_scores[:, 0]).T
            )
            positions.append(starts[window] + offset)
            scores.append(core_scores[offset, :, window])
        return np.concatenate(positions), np.concatenate(scores)


def _encode_chars(text: str) -> np.ndarray:
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return np.minimum(code_points, _VOCAB_SIZE - 1).astype(np.uint8)


def _training_batches(
    examples: Sequence[Example], kinds: list[str], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    separator = "\0" * 4
    padding = "\0" * _TRAINING_LENGTH
    char_ids = _encode_chars(
        padding + separator.join(text for text, _ in examples) + padding
    )
    tags = np.zeros(len(char_ids), np.int64)
    offsets = len(padding) + lengths_to_offsets(
        [len(text) + len(separator) for text, _ in examples]
    )
    span_bounds = [(len(padding), len(padding))]
    for offset, (_, spans) in zip(offsets, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = 2 * kinds.index(kind) + 2
            tags[offset + start] -= end > start
            span_bounds.append((offset + start, offset + end))
    span_bounds = np.array(span_bounds)
    while True:
        start, end = span_bounds[rng.integers(len(span_bounds), size=_TRAINING_BATCH)].T
        context_length = _TRAINING_LENGTH - (end - start)
        anchored_starts = start - (
            context_length * rng.uniform(0.2, 0.9, _TRAINING_BATCH)
        ).astype(int)
        random_starts = rng.integers(
            len(char_ids) - _TRAINING_LENGTH, size=_TRAINING_BATCH
        )
        starts = np.where(
            rng.random(_TRAINING_BATCH) < 0.4, anchored_starts, random_starts
        )
        indices = starts + np.arange(_TRAINING_LENGTH)[:, None]
        yield char_ids[indices], tags[indices]
