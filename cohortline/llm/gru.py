"""A GRU language model over a fixed vocabulary, with a class-factored softmax (Cho 2014; Goodman 2001).

Symbol `s` is member `s % class_size` of class `s // class_size`, so predicting it takes two small softmaxes
instead of one large one. Sequences are batched into parallel lanes, and arrays have shape (step, lane, unit).
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap

import numpy as np

from cohortline.llm.tasks import lengths_to_offsets

# End-of-document symbol. Reading it resets the hidden state.
END_SYMBOL = 0

_MAX_LANES = 256
_MIN_UPDATES = 48
_MAX_SAFE_LOGIT = 70


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions. `window` is the number of time steps that gradients are backpropagated through."""

    classes: int = 32
    class_size: int = 32
    embedding: int = 16
    hidden: int = 24
    window: int = 16

    @property
    def symbols(self) -> int:
        """The vocabulary size."""
        return self.classes * self.class_size

    @property
    def layout(self) -> dict[str, tuple[int, ...]]:
        """The shape of each parameter array. The three gates are ordered update, reset, candidate."""
        return {
            "embeddings": (self.symbols, self.embedding),
            "input_weights": (3, self.embedding, self.hidden),
            "state_weights": (3, self.hidden, self.hidden),
            "gate_bias": (3, 1, self.hidden),
            "class_weights": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "member_weights": (self.classes, self.class_size, self.hidden),
            "member_bias": (self.classes, self.class_size, 1),
        }


class Network:
    """A GRU whose parameters are stored in one vector, `flat`, with a named view for each array in the layout."""

    def __init__(self, shape: NetworkShape, flat: np.ndarray | None = None):
        offsets = lengths_to_offsets(
            [math.prod(size) for size in shape.layout.values()]
        )
        self.shape = shape
        self.flat = np.zeros(offsets[-1], np.float32) if flat is None else flat
        for (name, size), (start, end) in zip(shape.layout.items(), pairwise(offsets)):
            setattr(self, name, self.flat[start:end].reshape(size))

    @classmethod
    def untrained(cls, shape: NetworkShape, frequencies: np.ndarray) -> Network:
        """Initialise a network that predicts the unigram distribution of `frequencies`, regardless of context."""
        network = cls(shape)
        rng = np.random.default_rng(0)
        network.embeddings[:] = rng.normal(0, 0.3, network.embeddings.shape)
        for weights in (network.input_weights, network.state_weights):
            weights[:] = rng.normal(0, 0.5 / math.sqrt(weights.shape[1]), weights.shape)
        network.gate_bias[0] = 1
        by_class = frequencies.reshape(shape.classes, shape.class_size, 1)
        network.class_bias[:] = np.log(by_class.sum(1) / by_class.sum())
        network.member_bias[:] = np.log(by_class / by_class.sum(1, keepdims=True))
        return network

    def log_likelihoods(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each document, carrying the hidden state across windows."""
        totals = np.zeros(len(lengths))
        lanes = _assign_documents_to_lanes(lengths)
        state = np.zeros((len(lanes), self.shape.hidden), self.flat.dtype)
        projections = self._driven()
        for positions, doc_indices in _iter_lane_windows(
            lanes, lengths, self.shape.window * _MAX_LANES // len(lanes)
        ):
            states = self._read(
                _previous_symbols(symbols, positions), state, projections
            )
            state = states[-1]
            rows, targets = self._by_class(positions, symbols)
            sorted_states = states.reshape(positions.size, -1).take(rows, 0)
            log_probs = sum(starmap(_log_softmax, self._scores(sorted_states, targets)))
            np.add.at(totals, doc_indices.take(rows), log_probs.astype(np.float64))
        return totals

    def gradient(
        self,
        symbols: np.ndarray,
        positions: np.ndarray,
        inputs: np.ndarray,
        state: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of one window's negative log likelihood, and the final hidden state."""
        grads = Network(self.shape, np.zeros_like(self.flat))
        cache = []
        states = self._read(inputs, state, self._driven(), cache)
        rows, targets = self._by_class(positions, symbols)
        state_grads = self._output_errors(
            states.reshape(positions.size, -1).take(rows, 0), targets, grads
        )
        grad_rows = np.full(positions.size, len(rows))
        grad_rows[rows] = np.arange(len(rows))
        self._propagate(
            inputs, state_grads, grad_rows.reshape(positions.shape), cache, grads
        )
        return grads.flat, states[-1]

    def _driven(self) -> np.ndarray:
        """Return each symbol's input projection, including the bias, for each gate."""
        return self.embeddings @ self.input_weights + self.gate_bias

    def _read(
        self,
        inputs: np.ndarray,
        state: np.ndarray,
        projections: np.ndarray,
        cache: list | None = None,
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state after each step.

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step_inputs, has_boundary, next_state in zip(
            inputs, (inputs == END_SYMBOL).any(1).tolist(), states
        ):
            if has_boundary:
                state = state.copy()
                state[step_inputs == END_SYMBOL] = 0
            gates = projections.take(step_inputs, 1)
            recurrent = state @ self.state_weights
            sigmoid_gates = gates[:2]
            candidate = gates[2]
            reset_term = recurrent[2]
            sigmoid_gates += recurrent[:2]
            _sigmoid_in_place(sigmoid_gates)
            reset_term *= gates[1]
            candidate += reset_term
            update_term = state - np.tanh(candidate, out=candidate)
            update_term *= gates[0]
            if cache is not None:
                cache.append((state, gates, reset_term, update_term))
            state = np.add(candidate, update_term, out=next_state)
        return states

    def _by_class(
        self, positions: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a window's non-padding flat indices and their targets, sorted so that each class is contiguous."""
        rows = np.flatnonzero(positions.ravel() >= 0)
        targets = symbols.take(positions.take(rows))
        order = np.argsort(targets, kind="stable")
        return rows.take(order), targets.take(order)

    def _blocks(self, targets: np.ndarray) -> Iterator[tuple[int, slice]]:
        bounds = np.searchsorted(
            targets, np.arange(self.shape.classes + 1) * self.shape.class_size
        ).tolist()
        return (
            (class_id, slice(start, end))
            for class_id, (start, end) in enumerate(pairwise(bounds))
            if start < end
        )

    def _scores(
        self, states: np.ndarray, targets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the class logits, then the logits within each target's class, with one column per state.

        Each array is paired with the flat indices of its targets. Hidden states lie between -1 and 1, so the
        weights bound the logits, and the maximum is subtracted only when `exp` could overflow or underflow.
        """
        class_ids, member_ids = np.divmod(targets, self.shape.class_size)
        columns = np.arange(len(states))
        scores = self.class_weights @ states.T
        scores += self.class_bias
        yield _stabilise_logits(
            scores, self.class_weights, self.class_bias
        ), class_ids * np.intp(len(states)) + columns
        scores = np.empty((self.shape.class_size, len(states)), states.dtype)
        for class_id, block in self._blocks(targets):
            np.matmul(
                self.member_weights[class_id], states[block].T, out=scores[:, block]
            )
        scores += self.member_bias[:, :, 0].T.repeat(
            np.bincount(class_ids, minlength=self.shape.classes), axis=1
        )
        yield _stabilise_logits(
            scores, self.member_weights, self.member_bias
        ), member_ids * np.intp(len(states)) + columns

    def _output_errors(
        self, states: np.ndarray, targets: np.ndarray, grads: Network
    ) -> np.ndarray:
        """Write the output layer's gradients to `grads` and return the gradient for each hidden state.

        The result has an extra final row of zeros for padded lanes.
        """
        state_grads = np.zeros((len(states) + 1, self.shape.hidden), states.dtype)
        logit_grads = starmap(_softmax_gradient, self._scores(states, targets))
        class_grads = next(logit_grads)
        grads.class_weights[:], grads.class_bias[:, 0] = (
            class_grads @ states,
            class_grads.sum(1),
        )
        np.dot(class_grads.T, self.class_weights, out=state_grads[:-1])
        member_grads = next(logit_grads)
        blocks = dict(self._blocks(targets))
        grads.member_bias[list(blocks), :, 0] = np.add.reduceat(
            member_grads, [rows.start for rows in blocks.values()], 1
        ).T
        for class_id, block in blocks.items():
            np.matmul(
                member_grads[:, block],
                states[block],
                out=grads.member_weights[class_id],
            )
            state_grads[block] += (
                member_grads[:, block].T @ self.member_weights[class_id]
            )
        return state_grads

    def _propagate(
        self,
        inputs: np.ndarray,
        state_grads: np.ndarray,
        grad_rows: np.ndarray,
        cache: list,
        grads: Network,
    ) -> None:
        """Backpropagate through this window only. `grad_rows` maps each step and lane to its row of `state_grads`."""
        state_weights_t, input_weights_t = (
            weights.swapaxes(1, 2).copy()
            for weights in (self.state_weights, self.input_weights)
        )
        augmented_embeddings = np.pad(
            self.embeddings, ((0, 0), (0, 1)), constant_values=1
        )
        embedding_grads = np.empty(
            (*inputs.shape, self.shape.embedding), state_grads.dtype
        )
        projection_grads = 0
        recurrent_grad = 0
        for step in reversed(range(len(inputs))):
            prev_state, gates, reset_term, update_term = cache.pop()
            step_grad = state_grads.take(grad_rows[step], 0) + recurrent_grad
            recurrent_grad = step_grad * gates[0]
            step_grad -= recurrent_grad
            candidate_grad = step_grad * (1 - np.square(gates[2]))
            # From here on, `gates` is reused to hold the gate gradients.
            np.multiply(step_grad, update_term, out=gates[0])
            np.multiply(candidate_grad, gates[1], out=gates[2])
            np.multiply(candidate_grad - gates[2], reset_term, out=gates[1])
            grads.state_weights += prev_state.T @ gates
            for gate_contribution in gates @ state_weights_t:
                recurrent_grad += gate_contribution
            recurrent_grad[inputs[step] == END_SYMBOL] = 0
            gates[2] = candidate_grad
            projection_grads += augmented_embeddings.take(inputs[step], 0).T @ gates
            np.add.reduce(gates @ input_weights_t, out=embedding_grads[step])
        grads.input_weights[:], grads.gate_bias[:] = np.split(
            projection_grads, [-1], axis=1
        )
        flat_indices = (
            np.arange(self.embeddings.size)
            .reshape(self.embeddings.shape)
            .take(inputs, 0)
        )
        np.add.at(
            grads.embeddings.reshape(-1), flat_indices.ravel(), embedding_grads.ravel()
        )


class Trainer:
    """Trains a network using truncated backpropagation through time, with one Adam step per window."""

    def __init__(self, network: Network, rate: float):
        self.network = network
        self.rate = rate
        self.steps = 0
        self.mean = np.zeros_like(network.flat)
        self.variance = np.zeros_like(network.flat)

    def learn(self, symbols: np.ndarray) -> None:
        """Train for one pass over the concatenated documents, split into lanes of equal length."""
        shape = self.network.shape
        n_lanes = min(max(len(symbols) // (shape.window * _MIN_UPDATES), 1), _MAX_LANES)
        positions = np.arange(
            math.ceil(len(symbols) / n_lanes) * n_lanes, dtype=np.int32
        )
        positions[len(symbols) :] = -1
        state = np.zeros((n_lanes, shape.hidden), self.network.flat.dtype)
        for window_positions, inputs in _windows(
            symbols, positions.reshape(n_lanes, -1).T, shape.window
        ):
            grad, state = self.network.gradient(
                symbols, window_positions, inputs, state
            )
            self._step(grad / max(window_positions.size, float(np.linalg.norm(grad))))

    def _step(self, grad: np.ndarray) -> None:
        self.steps += 1
        self.mean += 0.1 * (grad - self.mean)
        self.variance += 0.01 * (grad * grad - self.variance)
        rate = self.rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        self.network.flat -= rate * self.mean / (np.sqrt(self.variance) + 1e-5)


def _sigmoid_in_place(values: np.ndarray) -> None:
    """Apply the sigmoid function in place, using tanh to avoid overflow."""
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _stabilise_logits(
    scores: np.ndarray, weights: np.ndarray, bias: np.ndarray
) -> np.ndarray:
    if (
        np.abs(weights) @ np.ones((weights.shape[-1], 1), weights.dtype) + np.abs(bias)
    ).max() > _MAX_SAFE_LOGIT:
        scores -= scores.max(0)
    return scores


def _log_softmax(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    return scores.take(chosen) - np.log(np.exp(scores, out=scores).sum(0))


def _softmax_gradient(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Overwrite `scores` with the cross-entropy gradient: the column-wise softmax minus 1 at the `chosen` indices."""
    scores *= 1 / np.exp(scores, out=scores).sum(0)
    scores.ravel()[chosen] -= 1
    return scores


def _windows(
    symbols: np.ndarray, positions: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's target positions and the input symbols that precede them."""
    for start in range(0, len(positions), steps):
        window_positions = np.ascontiguousarray(positions[start : start + steps])
        yield window_positions, _previous_symbols(symbols, window_positions)


def _previous_symbols(symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the symbol before each position. The first position wraps around to the final `END_SYMBOL`."""
    return symbols.take(positions - 1, mode="wrap").astype(np.intp)


def _assign_documents_to_lanes(lengths: np.ndarray) -> list[list[int]]:
    """Return each lane's document indices, greedily assigning the longest documents first to the least-loaded lane."""
    loads = [
        (0, lane)
        for lane in range(min(math.ceil(lengths.sum() / lengths.max()), _MAX_LANES))
    ]
    lanes = [[] for _ in loads]
    for doc_index in np.argsort(-lengths, kind="stable").tolist():
        load, lane = loads[0]
        lanes[lane].append(doc_index)
        heapq.heapreplace(loads, (load + int(lengths[doc_index]), lane))
    return lanes


def _iter_lane_windows(
    lanes: list[list[int]], lengths: np.ndarray, steps: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each window's target positions (-1 for padding) and document indices, both with shape (step, lane)."""
    order = np.concatenate(lanes)
    packed_offsets = lengths_to_offsets(lengths[order])
    lane_bounds = packed_offsets[lengths_to_offsets([len(lane) for lane in lanes])][
        :, None
    ]
    shifts = lengths_to_offsets(lengths)[order] - packed_offsets[:-1]
    n_steps = np.diff(lane_bounds, axis=0).max()
    for start in range(0, n_steps, steps):
        packed_positions = lane_bounds[:-1] + np.arange(
            start, min(start + steps, n_steps)
        )
        slots = np.searchsorted(packed_offsets[1:-1], packed_positions, "right")
        yield np.where(
            packed_positions < lane_bounds[1:], packed_positions + shifts[slots], -1
        ).T.copy(), order[slots].T.copy()
