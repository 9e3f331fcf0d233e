"""A bidirectional LSTM in NumPy for binary sequence labelling.

Each item has a bag of path tokens, a bag of words and a few numeric features. Sequences are
concatenated without padding, and each time step advances all sequences that are still active.
"""

from dataclasses import dataclass

import numpy as np

from marketflow.llm.adam import Adam
from marketflow.llm.words import enumerate_groups, group_sums

_PATH_WIDTH, _WORD_WIDTH, _HIDDEN = 16, 4, 16
# Per-step weight decay for word embeddings, so only consistently useful words affect the score.
_WORD_DECAY = 0.02
# Mean pooling includes this many zero vectors, so no single word dominates a short item.
_NEUTRAL_WORDS = 8
_DIRECTIONS = ("forward", "backward")


@dataclass(frozen=True)
class Bags:
    """Embedding table row indices for each item, delimited by consecutive ``bounds``."""

    rows: np.ndarray
    bounds: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spread(self, bag_grads: np.ndarray, table: np.ndarray) -> np.ndarray:
        """Compute the embedding table's gradient from the gradient of each bag's sum."""
        token_grads = np.repeat(bag_grads, self.sizes(), axis=0)
        return np.stack(
            [
                np.bincount(self.rows, dim_grads, len(table))
                for dim_grads in token_grads.T
            ],
            axis=1,
        )


@dataclass(frozen=True)
class Sequences:
    """A batch of concatenated sequences, delimited by consecutive ``bounds``."""

    paths: Bags
    words: Bags
    measures: np.ndarray
    bounds: np.ndarray

    def steps(self, direction: str) -> list[np.ndarray]:
        """Return the item indices for each time step, longest sequence first."""
        lengths = np.diff(self.bounds)
        order = np.argsort(-lengths, kind="stable")
        active_counts = np.searchsorted(
            -lengths[order], -np.arange(lengths.max(initial=0))
        )
        time_steps, ranks = enumerate_groups(active_counts)
        seq_ids = order[ranks]
        is_forward = direction == "forward"
        indices = (
            self.bounds[seq_ids] + time_steps
            if is_forward
            else self.bounds[seq_ids + 1] - 1 - time_steps
        )
        return np.split(indices, np.cumsum(active_counts)[:-1])


class BiLstm:
    """Embeds the bags, runs an LSTM in each direction and scores items using both hidden states."""

    def __init__(
        self, path_vocab_size: int, word_vocab_size: int, n_features: int, seed: int
    ):
        rng = np.random.default_rng(seed)
        input_dim = _PATH_WIDTH + _WORD_WIDTH + n_features + 1
        shapes = {
            "paths": (path_vocab_size, _PATH_WIDTH),
            "output": (input_dim + 2 * _HIDDEN,),
        }
        for direction in _DIRECTIONS:
            shapes[f"{direction} input"] = (input_dim, 4 * _HIDDEN)
            shapes[f"{direction} state"] = (_HIDDEN, 4 * _HIDDEN)
        self.weights = {
            name: rng.normal(0, 0.1, shape).astype(np.float32)
            for name, shape in shapes.items()
        }
        self.weights["words"] = np.zeros((word_vocab_size, _WORD_WIDTH), np.float32)

    def scores(self, batch: Sequences) -> np.ndarray:
        """Return the positive-class logit for every item."""
        inputs = self._embed(batch)
        states = [self._read(inputs, batch, direction) for direction in _DIRECTIONS]
        return np.hstack([inputs, *states]) @ self.weights["output"]

    def fit(
        self,
        batches: list[tuple[Sequences, np.ndarray]],
        epochs: int,
        learning_rate: float,
    ) -> None:
        """Minimise the cross-entropy on batches of sequences and their per-item labels."""
        optimiser = Adam(self.weights)
        schedule = batches * epochs
        for step, (batch, labels) in enumerate(schedule):
            decay_factor = 1 - step / len(schedule)
            optimiser.step(self.gradients(batch, labels), learning_rate * decay_factor)
            self.weights["words"] *= 1 - _WORD_DECAY * decay_factor

    def gradients(self, batch: Sequences, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Compute the gradients of the mean cross-entropy by backpropagation through time."""
        inputs = self._embed(batch)
        tapes = {direction: [] for direction in _DIRECTIONS}
        features = np.hstack(
            [inputs, *[self._read(inputs, batch, *entry) for entry in tapes.items()]]
        )
        d_logits = (_sigmoid(features @ self.weights["output"]) - labels) / len(labels)
        grads = {"output": d_logits @ features}
        d_inputs, *d_states = np.split(
            np.outer(d_logits, self.weights["output"]), [-2 * _HIDDEN, -_HIDDEN], axis=1
        )
        for (direction, tape), d_state in zip(tapes.items(), d_states):
            d_gates, prev_states = self._unwind(tape, d_state, direction)
            grads[f"{direction} input"] = inputs.T @ d_gates
            grads[f"{direction} state"] = prev_states.T @ d_gates
            d_inputs += d_gates @ self.weights[f"{direction} input"].T
        d_paths, d_words, _ = np.hsplit(
            d_inputs, [_PATH_WIDTH, _PATH_WIDTH + _WORD_WIDTH]
        )
        d_words = d_words / (batch.words.sizes() + _NEUTRAL_WORDS)[:, None]
        grads["paths"] = batch.paths.spread(d_paths, self.weights["paths"])
        grads["words"] = batch.words.spread(d_words, self.weights["words"])
        return grads

    def _embed(self, batch: Sequences) -> np.ndarray:
        """Concatenate each item's path embedding sum, word embedding mean, features and bias."""
        paths = group_sums(
            self.weights["paths"].take(batch.paths.rows, 0), batch.paths.bounds
        )
        words = group_sums(
            self.weights["words"].take(batch.words.rows, 0), batch.words.bounds
        )
        words /= (batch.words.sizes() + _NEUTRAL_WORDS)[:, None]
        return np.hstack(
            [paths, words, batch.measures, np.ones((len(paths), 1), np.float32)]
        )

    def _read(
        self,
        inputs: np.ndarray,
        batch: Sequences,
        direction: str,
        tape: list | None = None,
    ) -> np.ndarray:
        """Return each item's hidden state, saving activations on ``tape`` for :meth:`_unwind`."""
        projected_inputs = inputs @ self.weights[f"{direction} input"]
        recurrent_weights = self.weights[f"{direction} state"]
        states = np.zeros((len(inputs), _HIDDEN), inputs.dtype)
        state = cell = np.zeros((len(batch.bounds), _HIDDEN), inputs.dtype)
        for indices in batch.steps(direction):
            prev_state = state[: len(indices)]
            prev_cell = cell[: len(indices)]
            gates = _sigmoid(projected_inputs[indices] + prev_state @ recurrent_weights)
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                -1, 4, _HIDDEN
            ).swapaxes(0, 1)
            cell = forget_gate * prev_cell + input_gate * (2 * candidate - 1)
            cell_tanh = np.tanh(cell)
            states[indices] = state = output_gate * cell_tanh
            if tape is not None:
                tape.append((indices, gates, prev_state, prev_cell, cell_tanh))
        return states

    def _unwind(
        self, tape: list, d_states: np.ndarray, direction: str
    ) -> tuple[np.ndarray, ...]:
        """Return each item's gate pre-activation gradients and previous hidden state."""
        recurrent_weights = self.weights[f"{direction} state"]
        d_gates = np.zeros((len(d_states), 4 * _HIDDEN), d_states.dtype)
        prev_states = np.zeros_like(d_states)
        d_state_next, d_cell_next = np.zeros(
            (2, len(tape[0][0]), _HIDDEN), d_states.dtype
        )
        for indices, gates, prev_state, prev_cell, cell_tanh in reversed(tape):
            n_active = len(indices)
            input_gate, forget_gate, output_gate, candidate = gates.reshape(
                -1, 4, _HIDDEN
            ).swapaxes(0, 1)
            d_state = d_states[indices] + d_state_next[:n_active]
            d_cell = (
                d_state * output_gate * (1 - cell_tanh * cell_tanh)
                + d_cell_next[:n_active]
            )
            d_input_gate = d_cell * (2 * candidate - 1)
            d_forget_gate = d_cell * prev_cell
            d_activations = [
                d_input_gate,
                d_forget_gate,
                d_state * cell_tanh,
                2 * d_cell * input_gate,
            ]
            d_gates[indices] = d_step_gates = (
                np.hstack(d_activations) * gates * (1 - gates)
            )
            prev_states[indices] = prev_state
            d_state_next[:n_active], d_cell_next[:n_active] = (
                d_step_gates @ recurrent_weights.T,
                d_cell * forget_gate,
            )
        return d_gates, prev_states


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
