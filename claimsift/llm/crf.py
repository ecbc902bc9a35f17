"""Linear-chain conditional random field (CRF) over emission scores. Tag 0 means outside any span.

``transitions[a, b]`` is the score for tag ``b`` following ``a``. Sequences are implicitly padded
with tag 0 at both ends.
"""

import numpy as np

from claimsift.llm.arrays import lengths_to_offsets
from claimsift.llm.fitting import softmax


def nll_gradients(
    scores: np.ndarray, transitions: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute gradients of the negative log-likelihood of ``tags`` w.r.t. scores and transitions.

    ``scores`` has axes (position, tag, sequence), and ``tags`` has axes (position, sequence).
    """
    emissions = softmax(scores, axis=1)
    exp_transitions = np.exp(transitions)
    boundary_state = np.zeros_like(emissions[0])
    boundary_state[0] = 1
    forward = [boundary_state]
    for position in emissions:
        unnormalized = (exp_transitions.T @ forward[-1]) * position
        forward.append(unnormalized / unnormalized.sum(axis=0))

    grad_scores = np.empty_like(scores)
    grad_transitions = np.zeros_like(transitions)
    next_message = boundary_state
    for position in range(len(scores), -1, -1):
        backward = exp_transitions @ next_message
        normalizer = (forward[position] * backward).sum(axis=0)
        grad_transitions += (forward[position] / normalizer) @ next_message.T
        if position:
            grad_scores[position - 1] = forward[position] * backward / normalizer
            next_message = emissions[position - 1] * backward / normalizer
    grad_transitions *= exp_transitions

    grad_scores -= tags[:, None] == np.arange(len(exp_transitions))[:, None]
    path = np.pad(tags, [(1, 1), (0, 0)])
    observed_counts = np.bincount(
        (path[:-1] * len(exp_transitions) + path[1:]).ravel(),
        minlength=exp_transitions.size,
    )
    return grad_scores, grad_transitions - observed_counts.reshape(
        exp_transitions.shape
    ).astype(exp_transitions.dtype)


def viterbi_pruning_margin(transitions: np.ndarray) -> float:
    """Return the score margin above which tag 0 wins a position regardless of transitions.

    Wherever tag 0 outscores all other tags by more than this margin, the best path uses tag 0. The
    segments between those positions can be decoded independently without changing the result.
    """
    incoming_gain = (transitions - transitions[:, :1]).max(axis=0)
    outgoing_gain = (transitions - transitions[:1]).max(axis=1)
    return float((incoming_gain + outgoing_gain).max())


def viterbi_decode(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the Viterbi tags for concatenated segments. ``scores`` has axes (position, tag)."""
    order = np.argsort(-lengths)
    starts = lengths_to_offsets(lengths)[order]
    # Segments are decoded as one batch, so count how many are still active at each step.
    active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    best_scores = transitions[0] + scores[starts]
    backpointers = np.zeros(scores.shape, np.uint8)
    for step, count in enumerate(active_counts[1:], 1):
        positions = starts[:count] + step
        candidates = best_scores[:count, None, :] + transitions.T
        backpointers[positions] = candidates.argmax(axis=2)
        best_scores[:count] = candidates.max(axis=2) + scores[positions]

    tags = np.zeros(len(scores), np.uint8)
    current_tags = (best_scores + transitions[:, 0]).argmax(axis=1)
    for step, count in reversed(list(enumerate(active_counts))):
        positions = starts[:count] + step
        tags[positions] = current_tags[:count]
        current_tags[:count] = backpointers[positions, current_tags[:count]]
    return tags
