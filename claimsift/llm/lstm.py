"""A NumPy bidirectional LSTM that outputs per-tag scores for each position in a symbol sequence.

Array axes are ordered as position, direction, unit, sequence. This makes one time step for both
directions and the whole batch a single matrix product plus a few operations on contiguous rows.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np


class StepCache(NamedTuple):
    """Activations from one time step, cached for the backward pass."""

    inputs: np.ndarray
    gates: np.ndarray
    earlier_cells: np.ndarray
    squashed_cells: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """``embedding`` has one column per symbol. For each direction, ``gates`` maps the hidden state,
    embedding and a bias term to the input, forget, output and candidate gates, and ``output``
    projects the hidden state to tag scores, to which ``bias`` is added."""

    embedding: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        vocab_size: int,
        embedding_size: int,
        units: int,
        n_tags: int,
        rng: np.random.Generator,
    ) -> Self:
        """Initialize a model with random weights and a positive offset on the forget gate bias."""

        def sample_normal(std: float, *shape: int) -> np.ndarray:
            return rng.normal(0, std, shape).astype(np.float32)

        gates = sample_normal(0.25, 2, 4 * units, units + embedding_size + 1)
        gates[:, units : 2 * units, -1] += 0.5
        output = sample_normal(0.3, 2, n_tags, units)
        bias = sample_normal(0, n_tags, 1)
        return cls(sample_normal(0.5, embedding_size, vocab_size), gates, output, bias)

    def scores(
        self, symbols: np.ndarray, caches: list[StepCache] | None = None
    ) -> np.ndarray:
        """Return scores of shape (length, tags, batch) for ``symbols`` of shape (length, batch)."""
        seq_len, batch_size = symbols.shape
        units = self.output.shape[2]
        embedded = self.embedding.take(symbols, axis=1)
        inputs = np.ones((2, self.gates.shape[2], batch_size), np.float32)
        gates = np.empty((2, 4 * units, batch_size), np.float32)
        hidden = inputs[:, :units]
        cells = np.zeros((2, units, batch_size), np.float32)
        sigmoids, (input_gate, forget_gate, output_gate, candidate) = gates[
            :, : 3 * units
        ], np.split(gates, 4, 1)
        hidden[:] = 0
        scores = np.broadcast_to(
            self.bias, (seq_len, len(self.bias), batch_size)
        ).copy()
        for step in range(seq_len):
            inputs[0, units:-1], inputs[1, units:-1] = (
                embedded[:, step],
                embedded[:, ~step],
            )
            # Writing the sigmoid as (1 + tanh) / 2 lets one tanh call activate all four gates.
            np.tanh(np.matmul(self.gates, inputs, out=gates), out=gates)
            sigmoids += 1
            sigmoids *= 0.5
            prev_cells, cells = cells, forget_gate * cells
            cells += input_gate * candidate
            tanh_cells = np.tanh(cells)
            if caches is not None:
                caches.append(
                    StepCache(
                        inputs.copy(),
                        gates.copy(),
                        prev_cells,
                        tanh_cells,
                        output_gate * tanh_cells,
                    )
                )
            forward_scores, backward_scores = self.output @ np.multiply(
                output_gate, tanh_cells, out=hidden
            )
            scores[step] += forward_scores
            scores[~step] += backward_scores
        return scores

    def gradients(
        self, symbols: np.ndarray, caches: list[StepCache], grad_scores: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Backpropagate ``grad_scores`` through time and return each parameter's loss gradient."""
        units = self.output.shape[2]
        grad_gates = np.zeros_like(self.gates)
        grad_output = np.zeros_like(self.output)
        grad_embedded = np.zeros((len(self.embedding), *symbols.shape), np.float32)
        grad_hidden = grad_cells = 0
        for step, cache in reversed(list(enumerate(caches))):
            input_gate, forget_gate, output_gate, candidate = np.split(
                cache.gates, 4, 1
            )
            grad_step = grad_scores[[step, ~step]]
            grad_output += grad_step @ cache.hidden.swapaxes(1, 2)
            grad_hidden = grad_hidden + self.output.swapaxes(1, 2) @ grad_step
            grad_cells = grad_cells + grad_hidden * output_gate * (
                1 - np.square(cache.squashed_cells)
            )
            grad_input_forget = grad_cells * candidate, grad_cells * cache.earlier_cells
            grad_preactivations = np.concatenate(
                [
                    *grad_input_forget,
                    grad_hidden * cache.squashed_cells,
                    grad_cells * input_gate,
                ],
                1,
            )
            sigmoids = cache.gates[:, : 3 * units]
            grad_preactivations[:, : 3 * units] *= 2 * sigmoids * (1 - sigmoids)
            grad_preactivations[:, 3 * units :] *= 1 - np.square(candidate)
            grad_gates += grad_preactivations @ cache.inputs.swapaxes(1, 2)
            grad_inputs = self.gates.swapaxes(1, 2) @ grad_preactivations
            grad_embedded[:, step] += grad_inputs[0, units:-1]
            grad_embedded[:, ~step] += grad_inputs[1, units:-1]
            grad_hidden = grad_inputs[:, :units]
            grad_cells = grad_cells * forget_gate
        vocab_size = self.embedding.shape[1]
        grad_embedding = [
            np.bincount(symbols.ravel(), row.ravel(), vocab_size)
            for row in grad_embedded
        ]
        return {
            "embedding": np.array(grad_embedding, np.float32),
            "gates": grad_gates,
            "output": grad_output,
            "bias": grad_scores.sum(axis=(0, 2))[:, None],
        }
