"""A NumPy bidirectional GRU that classifies every byte in a window.

The cell follows Cho et al. (2014), with the reset gate applied after the recurrent projection.
Windows are the columns of a (position, window) symbol matrix, so each time step is vectorized over
all windows and both directions. Gates are ordered reset, update, candidate.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from skyledger.session import register_module_by_value

register_module_by_value(__name__)

PADDING = 256
VOCAB_SIZE = 257
RESET, UPDATE, CANDIDATE = range(3)
GATE_SATURATION = 1e20


class GRUWeights(NamedTuple):
    """GRU weights or their gradients."""

    inputs: np.ndarray  # shape: (gates, directions * symbols, units)
    recurrent: np.ndarray  # shape: (gates, directions, units, units)
    readout: np.ndarray  # shape: (directions, units, labels)
    bias: np.ndarray  # shape: (labels,)


def init_network(units: int, n_labels: int, rng: np.random.Generator) -> GRUWeights:
    """Initialize random weights. Padding saturates the update gate, leaving the state unchanged."""
    inputs = rng.normal(0, 0.1, (3, 2 * VOCAB_SIZE, units))
    inputs[UPDATE] += np.linspace(-1, 3, units)
    inputs[UPDATE, PADDING::VOCAB_SIZE] = GATE_SATURATION
    recurrent = rng.normal(0, units**-0.5, (3, 2, units, units))
    readout = rng.normal(0, units**-0.5, (2, units, n_labels))
    return GRUWeights(
        *map(np.float32, (inputs, recurrent, readout, np.zeros(n_labels)))
    )


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return the row index into the input weights for each step, direction and window."""
    return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)


def _fast_sigmoid(values: np.ndarray) -> None:
    """Apply `x / (1 + |x|)` rescaled to [0, 1] in place, which avoids computing an exponential."""
    scale = np.abs(values)
    scale += 1
    values /= scale
    values *= 0.5
    values += 0.5


def _fast_sigmoid_derivative(gate: np.ndarray) -> np.ndarray:
    """Compute the derivative of `_fast_sigmoid` from its output."""
    return 2 * np.minimum(gate, 1 - gate) ** 2


def _forward_steps(
    network: GRUWeights, indices: np.ndarray, states: np.ndarray
) -> Iterator[tuple]:
    """Fill `states[1:]`, yielding each step's gates and the candidate's recurrent projection."""
    for step, symbols in enumerate(indices):
        state, next_state = states[step], states[step + 1]
        gates = network.inputs.take(symbols, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates = gates[:CANDIDATE]
        candidate = gates[CANDIDATE]
        sigmoid_gates += hidden_proj[:CANDIDATE]
        _fast_sigmoid(sigmoid_gates)
        candidate += gates[RESET] * hidden_proj[CANDIDATE]
        np.tanh(candidate, out=candidate)
        np.subtract(state, candidate, out=next_state)
        next_state *= gates[UPDATE]
        next_state += candidate
        yield gates, hidden_proj[CANDIDATE]


def _init_states(network: GRUWeights, windows: np.ndarray) -> np.ndarray:
    length, batch_size = windows.shape
    return np.zeros(
        (length + 1, 2, batch_size, network.inputs.shape[-1]), network.inputs.dtype
    )


def _align_states(states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return states[1:, 0], states[:0:-1, 1]


def _compute_output_scores(network: GRUWeights, states: np.ndarray) -> np.ndarray:
    forward, backward = (state.swapaxes(1, 2) for state in _align_states(states))
    scores = network.readout[0].T @ forward
    scores += network.readout[1].T @ backward
    scores += network.bias[:, None]
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def predict_probabilities(network: GRUWeights, windows: np.ndarray) -> np.ndarray:
    """Return probabilities indexed by (position, label, window), with padding masked to zero."""
    states = _init_states(network, windows)
    for _ in _forward_steps(network, _bidirectional_indices(windows), states):
        pass
    return _compute_output_scores(network, states) * (windows != PADDING)[:, None]


def compute_gradients(
    network: GRUWeights, windows: np.ndarray, labels: np.ndarray
) -> GRUWeights:
    """Backpropagate the mean per-byte cross-entropy through time, given one label per window."""
    indices = _bidirectional_indices(windows)
    states = _init_states(network, windows)
    activations = list(_forward_steps(network, indices, states))

    is_byte = windows != PADDING
    d_logits = _compute_output_scores(network, states).swapaxes(1, 2)
    d_logits[:, np.arange(len(labels)), labels] -= 1
    d_logits *= is_byte[..., None] / is_byte.sum()
    d_readout = [
        np.tensordot(state, d_logits, ([0, 1], [0, 1]))
        for state in _align_states(states)
    ]
    d_states = np.stack([d_logits, d_logits[::-1]], axis=1) @ network.readout.swapaxes(
        1, 2
    )

    d_gates = np.empty((3, *d_states.shape), d_states.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_carry = 0
    for step in reversed(range(len(indices))):
        (reset, update, candidate), hidden_proj = activations[step]
        d_state = d_states[step] + d_carry
        d_step = d_gates[:, step]
        d_step[CANDIDATE] = d_state * (1 - update) * (1 - candidate**2)
        d_step[UPDATE] = (
            d_state * (states[step] - candidate) * _fast_sigmoid_derivative(update)
        )
        d_step[RESET] = (
            d_step[CANDIDATE] * hidden_proj * _fast_sigmoid_derivative(reset)
        )
        d_hidden_proj = d_step.copy()
        d_hidden_proj[CANDIDATE] *= reset
        d_recurrent += states[step].swapaxes(1, 2) @ d_hidden_proj
        d_carry = d_state * update + (
            d_hidden_proj @ network.recurrent.swapaxes(2, 3)
        ).sum(axis=0)

    units = states.shape[-1]
    flat_indices = (indices[..., None] * units + np.arange(units)).ravel()
    d_inputs = [
        np.bincount(flat_indices, grad.ravel(), 2 * VOCAB_SIZE * units)
        for grad in d_gates
    ]
    d_inputs = np.reshape(d_inputs, network.inputs.shape)
    return GRUWeights(
        d_inputs, d_recurrent, np.array(d_readout), d_logits.sum(axis=(0, 1))
    )


def train(
    network: GRUWeights,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float,
) -> None:
    """Train in place on (windows, labels) batches, using Adam with learning rate decay."""
    moments1, moments2 = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, batch in zip(range(1, steps + 1), batches):
        grads = compute_gradients(network, *batch)
        clip_factor = max(1.0, sum(float(np.sum(grad**2)) for grad in grads) ** 0.5)
        step_size = learning_rate * min(1, 2 * (steps + 1 - step) / steps)
        for weights, grad, moment1, moment2 in zip(network, grads, moments1, moments2):
            moment1 += 0.1 * (grad / clip_factor - moment1)
            moment2 += 0.01 * ((grad / clip_factor) ** 2 - moment2)
            denominator = np.sqrt(moment2 / (1 - 0.99**step)) + 1e-8
            weights -= step_size * moment1 / (1 - 0.9**step) / denominator
