"""A bidirectional GRU that labels every byte of a window (Cho et al., 2014).

Windows are batched as the columns of a (position, window) byte array.
Gates and candidates use the activation x / sqrt(1 + x * x), which is shaped like tanh but much
cheaper to compute.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# Position order for the forward and backward directions.
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """The network weights. Gates are ordered update, reset, candidate."""

    inputs: np.ndarray  # direction, gate, byte, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    carried: np.ndarray
    candidate: np.ndarray
    after: np.ndarray


def initialise_network(n_labels: int, units: int, rng: np.random.Generator) -> Network:
    shapes = (
        (2, 3, 256, units),
        (2, 3, units, units),
        (2, n_labels, units),
        (n_labels, 1),
    )
    return Network(*(rng.normal(0, 0.1, shape).astype(np.float32) for shape in shapes))


def _activate_in_place(values: np.ndarray) -> None:
    """Apply the activation function in place, mapping values to (-1, 1)."""
    squares = np.square(values)
    squares += 1
    values /= np.sqrt(squares, out=squares)


def _activation_derivative(activations: np.ndarray) -> np.ndarray:
    one_minus_square = np.maximum(1 - np.square(activations), 0)
    return one_minus_square * np.sqrt(one_minus_square)


def _gate_derivative(gates: np.ndarray) -> np.ndarray:
    return _activation_derivative(2 * gates - 1) / 2


def _forward_pass(
    network: Network, direction: int, windows: np.ndarray
) -> Iterator[_Step]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    state = np.zeros((windows.shape[1], input_weights.shape[-1]), input_weights.dtype)
    for step_bytes in windows[_DIRECTIONS[direction]]:
        input_proj = input_weights.take(step_bytes, axis=1)
        hidden_proj = state @ recurrent_weights
        # Gates are activations rescaled to (0, 1). All are computed in place.
        gates, candidate = input_proj[:2], input_proj[2]
        gates += hidden_proj[:2]
        _activate_in_place(gates)
        gates += 1
        gates *= 0.5
        candidate += gates[1] * hidden_proj[2]
        _activate_in_place(candidate)
        prev_state, state = state, state - candidate
        state *= gates[0]
        state += candidate
        yield _Step(prev_state, *gates, hidden_proj[2], candidate, state)


def _compute_probabilities(
    network: Network, shape: tuple[int, int], passes: list
) -> np.ndarray:
    logits = np.tile(network.bias, (shape[0], 1, shape[1]))
    for order, output_weights, steps in zip(_DIRECTIONS, network.outputs, passes):
        for step_logits, step in zip(logits[order], steps):
            step_logits += output_weights @ step.after.T
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    return np.divide(exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits)


def predict_label_probabilities(network: Network, windows: np.ndarray) -> np.ndarray:
    """Return per-byte label probabilities as a (position, label, window) array."""
    return _compute_probabilities(
        network,
        windows.shape,
        [_forward_pass(network, direction, windows) for direction in (0, 1)],
    )


def compute_gradient(
    network: Network, windows: np.ndarray, labels: np.ndarray, loss_weights: np.ndarray
) -> Network:
    """Compute the gradient of the loss by backpropagation through time.

    The loss is the sum of the per-byte cross-entropy, weighted by `loss_weights`.
    """
    passes = [list(_forward_pass(network, direction, windows)) for direction in (0, 1)]
    d_logits = _compute_probabilities(network, windows.shape, passes)
    d_logits[:, labels, np.arange(len(labels))] -= 1
    d_logits *= loss_weights[:, None]

    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = d_logits.sum(axis=(0, 2))
    for direction, (order, steps) in enumerate(zip(_DIRECTIONS, passes)):
        recurrent_transposed = network.recurrent[direction].transpose(0, 2, 1).copy()
        d_state = np.zeros_like(steps[0].after)
        d_input_proj = []
        for step, d_step_logits in zip(reversed(steps), d_logits[order][::-1]):
            grads.outputs[direction] += d_step_logits @ step.after
            d_state += d_step_logits.T @ network.outputs[direction]
            d_update = (
                d_state * (step.before - step.candidate) * _gate_derivative(step.update)
            )
            d_candidate = (
                d_state * (1 - step.update) * _activation_derivative(step.candidate)
            )
            d_candidate_proj = d_candidate * step.reset
            d_reset = d_candidate * step.carried * _gate_derivative(step.reset)
            d_input_proj.append([d_update, d_reset, d_candidate])
            d_hidden_proj = np.array([d_update, d_reset, d_candidate_proj])
            grads.recurrent[direction] += step.before.T @ d_hidden_proj
            d_state = d_state * step.update + (
                d_hidden_proj @ recurrent_transposed
            ).sum(axis=0)
        input_grad = grads.inputs[direction]
        flat_indices = (
            np.arange(input_grad.size)
            .reshape(input_grad.shape)[:, windows[order][::-1]]
            .swapaxes(0, 1)
        )
        input_grad.flat = np.bincount(
            flat_indices.ravel(), np.ravel(d_input_proj), input_grad.size
        )
    return grads


def train(
    network: Network,
    sample_batch: Callable[[], tuple[np.ndarray, np.ndarray, np.ndarray]],
    steps: int,
    learning_rate: float = 0.03,
) -> Network:
    """Train the network in place using Adam, gradient clipping and linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        grads = compute_gradient(network, *sample_batch())
        clip_divisor = max(1.0, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad / clip_divisor - m)
            v += 0.01 * ((grad / clip_divisor) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-8)
    return network
