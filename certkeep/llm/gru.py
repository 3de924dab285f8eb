"""A byte-level bidirectional GRU, trained with backpropagation through time.

Arrays are laid out as (time, direction, feature, window). Both directions are computed in one
matrix multiplication, with the backward direction reading the reversed bytes, and every feature
slice is contiguous. Gates and states use the softsign activation (Glorot and Bengio, 2010), which
is much cheaper than ``tanh``.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from certkeep.llm.learning import Adam, softmax


class _StepCache(NamedTuple):
    """Activations of one time step, cached for backpropagation.

    ``recalled`` is the projection of the previous hidden state, before the reset gate is applied.
    """

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray


def _softsign(values: np.ndarray) -> None:
    """Apply softsign in place, mapping values into (-1, 1)."""
    scale = np.abs(values)
    scale += 1
    values /= scale


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    """Compute the derivative of softsign from its output."""
    return np.square(1 - np.abs(activations))


class ByteGru:
    """Bidirectional GRU that predicts class probabilities at each position of a byte window."""

    def __init__(
        self, classes: int, hidden: int, embedding: int, random: np.random.Generator
    ):
        def init_weights(scale: float, *shape: int) -> np.ndarray:
            return random.normal(0, scale, shape).astype(np.float32)

        self.hidden = hidden
        input_dim = hidden + embedding + 1
        self.embeddings = init_weights(1.0, embedding, 256)
        # Columns: hidden state, byte embedding, bias. Rows: update gate, reset gate, then the
        # hidden-state and input projections of the candidate state.
        self._connected = np.ones((4 * hidden, input_dim), np.float32)
        self._connected[2 * hidden : 3 * hidden, hidden:-1] = 0
        self._connected[3 * hidden :, :hidden] = 0
        self.recurrent = (
            init_weights(input_dim**-0.5, 2, 4 * hidden, input_dim) * self._connected
        )
        self.recurrent[:, :hidden, -1] = 0.5
        self.output = init_weights(hidden**-0.5, 2, classes, hidden)
        self.output_bias = np.zeros((classes, 1), np.float32)

    @property
    def weights(self) -> list[np.ndarray]:
        return [self.embeddings, self.recurrent, self.output, self.output_bias]

    def _advance(self, inputs: np.ndarray, state: np.ndarray) -> _StepCache:
        """Run one time step, writing the new hidden state to ``state``.

        The leading features of ``inputs`` hold the previous hidden state.
        """
        h, preacts = self.hidden, self.recurrent @ inputs
        gates = preacts[:, : 2 * h]
        hidden_proj = preacts[:, 2 * h : 3 * h]
        candidate = preacts[:, 3 * h :]
        _softsign(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[:, h:] * hidden_proj
        _softsign(candidate)
        np.subtract(inputs[:, :h], candidate, out=state)
        state *= gates[:, :h]
        state += candidate
        return _StepCache(gates, hidden_proj, candidate)

    def _run(self, windows: np.ndarray) -> tuple[np.ndarray, list[_StepCache]]:
        """Run the forward pass and return each step's inputs and cached activations.

        Each step's inputs begin with the hidden state from the previous step.
        """
        h, (num_windows, seq_len) = self.hidden, windows.shape
        inputs = np.empty(
            (seq_len + 1, 2, self.recurrent.shape[2], num_windows), self.recurrent.dtype
        )
        inputs[0, :, :h], inputs[:, :, -1] = 0, 1
        for t, byte_ids in enumerate(windows.T):
            inputs[t, 0, h:-1] = inputs[seq_len - 1 - t, 1, h:-1] = (
                self.embeddings.take(byte_ids, 1)
            )
        return inputs, [
            self._advance(inputs[t], inputs[t + 1, :, :h]) for t in range(seq_len)
        ]

    def _states(
        self,
        forward_bytes: np.ndarray,
        backward_bytes: np.ndarray,
        initial_state: np.ndarray | float,
    ) -> Iterator[np.ndarray]:
        """Yield the hidden states of both directions after each byte.

        The same buffer is yielded at every step, and callers may modify it in place.
        """
        h = self.hidden
        embedding_table = np.ascontiguousarray(self.embeddings.T)
        inputs = np.ones(
            (2, self.recurrent.shape[2], len(forward_bytes)), self.recurrent.dtype
        )
        state = inputs[:, :h]
        embedded = inputs[:, h:-1].swapaxes(1, 2)
        state[:] = initial_state
        for byte_ids in np.stack([forward_bytes.T, backward_bytes.T], axis=1).copy():
            embedded[:] = embedding_table.take(byte_ids, axis=0)
            self._advance(inputs, state)
            yield state

    def run_up(self, left_context: np.ndarray, right_context: np.ndarray) -> np.ndarray:
        """Warm up the forward state on the left context and the backward state on the right."""
        *_, state = self._states(left_context, right_context[:, ::-1], 0)
        return state

    def read(
        self, windows: np.ndarray, lengths: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's probabilities summed over its unpadded bytes, and its final states.

        ``lengths`` holds the unpadded lengths and must be sorted in ascending order. States have
        shape (direction, feature, window). ``initial_states`` holds the forward state before the
        first byte and the backward state after the last.
        """
        (num_windows, seq_len), final_states = windows.shape, np.empty_like(
            initial_states
        )
        logits = np.empty(
            (seq_len, *self.output.shape[:2], num_windows), self.output.dtype
        )
        offsets = np.searchsorted(lengths, np.arange(seq_len + 2)).tolist()
        slices_by_length = {
            length: slice(*offsets[length : length + 2])
            for length in np.unique(lengths).tolist()
        }
        for step, state in enumerate(
            self._states(windows, windows[:, ::-1], initial_states), 1
        ):
            np.matmul(self.output, state, out=logits[step - 1])
            if ending := slices_by_length.get(step):
                final_states[0, :, ending] = state[0, :, ending]
            if starting := slices_by_length.get(seq_len - step):
                state[1, :, starting] = initial_states[1, :, starting]
        final_states[1], prob_sums = state[1], 0
        for positions in np.array_split(np.arange(seq_len), 1 + seq_len // 32):
            probs = softmax(
                logits[positions, 0] + logits[-1 - positions, 1] + self.output_bias,
                axis=1,
            )
            prob_sums += (probs * (positions[:, None, None] < lengths)).sum(axis=0)
        return prob_sums.T, final_states

    def _label(self, inputs: np.ndarray) -> np.ndarray:
        logits = self.output @ inputs[1:, :, : self.hidden]
        return softmax(logits[:, 0] + logits[::-1, 1] + self.output_bias, axis=1)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Map bytes shaped (window, position) to probabilities shaped (position, class, window)."""
        return self._label(self._run(windows)[0])

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradients of the weighted cross-entropy loss.

        ``loss_weights`` has shape (position, window).
        """
        h, (inputs, caches) = self.hidden, self._run(windows)
        d_logits = self._label(inputs)
        d_logits[:, labels, np.arange(len(labels))] -= 1
        d_logits *= loss_weights[:, None]
        d_logits_bidir = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_state_from_output = self.output.swapaxes(1, 2) @ d_logits_bidir

        d_preacts = np.empty((len(caches), 2, 4 * h, len(windows)), inputs.dtype)
        d_inputs = np.empty_like(inputs[:-1])
        d_state = np.zeros_like(d_state_from_output[0])
        for t in reversed(range(len(caches))):
            gates, hidden_proj, candidate = caches[t]
            d_state = d_state + d_state_from_output[t]
            d_carry = d_state * gates[:, :h]
            d_candidate = (d_state - d_carry) * _softsign_derivative(candidate)
            d_preacts[t, :, :h] = d_state * (inputs[t, :, :h] - candidate)
            d_preacts[t, :, h : 2 * h] = d_candidate * hidden_proj
            d_preacts[t, :, : 2 * h] *= 0.5 * _softsign_derivative(2 * gates - 1)
            d_preacts[t, :, 2 * h : 3 * h] = d_candidate * gates[:, h:]
            d_preacts[t, :, 3 * h :] = d_candidate
            d_inputs[t] = self.recurrent.swapaxes(1, 2) @ d_preacts[t]
            d_state = d_carry + d_inputs[t, :, :h]

        d_embedded = (d_inputs[:, 0, h:-1] + d_inputs[::-1, 1, h:-1]).swapaxes(0, 1)
        byte_ids = windows.T.ravel()
        return [
            np.array([np.bincount(byte_ids, row.ravel(), 256) for row in d_embedded]),
            (d_preacts @ inputs[:-1].swapaxes(2, 3)).sum(axis=0) * self._connected,
            (d_logits_bidir @ inputs[1:, :, :h].swapaxes(2, 3)).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        ]

    def fit(
        self,
        windows: np.ndarray,
        lengths: np.ndarray,
        labels: np.ndarray,
        steps: int,
        random: np.random.Generator,
        batch_size: int = 64,
    ) -> None:
        """Train on right-padded windows, where ``lengths`` holds the unpadded length of each."""
        optimizer = Adam(self.weights, rate=0.02, steps=steps)
        positions = np.arange(windows.shape[1])[:, None]
        for batch in random.integers(len(windows), size=(steps, batch_size)):
            mask = (positions < lengths[batch]).astype(np.float32)
            gradients = self.gradients(windows[batch], labels[batch], mask / mask.sum())
            norm = np.sqrt(sum(np.square(grad).sum() for grad in gradients))
            optimizer.step([grad / max(norm, 1.0) for grad in gradients])
