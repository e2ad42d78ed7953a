"""A NumPy bidirectional gated recurrent unit (GRU) network that classifies every byte of a text.

Texts are split into windows that are batched as the columns of one array. Both directions advance in the same step,
with the backward direction reading the reversed window. Each window must start from the final hidden states of its
neighbours. These are first estimated from the neighbours' last bytes, and windows are recomputed until their initial
states converge. The result matches a single pass over the whole text, to within 1e-3 in each propagated state.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

WINDOW_BYTES = 512
# Backpropagation through time is truncated to this many steps.
EXAMPLE_BYTES = 64
_GUESS_BYTES, _STATE_TOLERANCE = 128, 1e-3
# This byte never occurs in UTF-8. It pads a text's last window and leaves the hidden state unchanged.
_PAD_BYTE = 0xFF
_WINDOW_BATCH_SIZE = 512


class GruNetwork(NamedTuple):
    """GRU weights. The gate axis is ordered: update gate, reset gate, candidate state."""

    inputs: np.ndarray  # gate, direction * 256 + byte, unit
    recurrent: np.ndarray  # gate, direction, unit, unit
    outputs: np.ndarray  # direction, label, unit
    bias: np.ndarray  # label, 1


class _StepActivations(NamedTuple):
    state: np.ndarray
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray


def split_into_windows(texts: list[bytes], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes of ``texts`` as a padded (position, window) array, and the text index of each window."""
    counts = [-(-len(text) // size) for text in texts]
    padded = b"".join(
        text.ljust(count * size, bytes([_PAD_BYTE]))
        for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(-1, size).T, np.repeat(
        np.arange(len(texts)), counts
    )


def init_network(n_labels: int, units: int, rng: np.random.Generator) -> GruNetwork:
    def randn(scale: float, *shape: int) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    inputs = randn(0.3, 3, 512, units)
    inputs[0, _PAD_BYTE::256] = 1e4
    return GruNetwork(
        inputs,
        randn(units**-0.5, 3, 2, units, units),
        randn(0.1, 2, n_labels, units),
        randn(0, n_labels, 1),
    )


def _encode_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1].astype(np.uint16) + 256], axis=1)


def zero_states(network: GruNetwork, n_windows: int) -> np.ndarray:
    """Return the all-zero hidden states used at both ends of a text, with shape (direction, window, unit)."""
    return np.zeros((2, n_windows, network.inputs.shape[-1]), network.inputs.dtype)


def _steps(
    network: GruNetwork, inputs: np.ndarray, state: np.ndarray
) -> Iterator[_StepActivations]:
    for symbols in inputs:
        gates = network.inputs.take(symbols, axis=1)
        hidden_proj = state @ network.recurrent
        sigmoid_gates, candidate = gates[:2], gates[2]
        # Compute the sigmoid in place via tanh.
        sigmoid_gates += hidden_proj[:2]
        sigmoid_gates *= 0.5
        np.tanh(sigmoid_gates, out=sigmoid_gates)
        sigmoid_gates *= 0.5
        sigmoid_gates += 0.5
        candidate += sigmoid_gates[1] * hidden_proj[2]
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = candidate + sigmoid_gates[0] * (state - candidate)
        yield _StepActivations(state, prev_state, gates, hidden_proj[2])


def _predict_positions(
    network: GruNetwork, steps: Iterable[_StepActivations], shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return probabilities with shape (position, label, window), and the final hidden states."""
    logits = np.tile(network.bias, (shape[0], 1, shape[1]))
    for position, (state, *_) in enumerate(steps):
        forward, backward = network.outputs @ state.mT
        logits[position] += forward
        logits[-1 - position] += backward
    logits -= logits.max(axis=1, keepdims=True)
    exp_logits = np.exp(logits, out=logits)
    return (
        np.divide(exp_logits, exp_logits.sum(axis=1, keepdims=True), out=exp_logits),
        state,
    )


def pooled_probabilities(
    network: GruNetwork, texts: list[bytes], in_vocab: np.ndarray
) -> np.ndarray:
    """Return each label's probability for each text, mean-pooled over all its bytes. Empty texts get zeros.

    Byte values not set in the ``in_vocab`` mask contribute zero to every label.
    """
    windows, text_ids = split_into_windows(texts, WINDOW_BYTES)
    byte_mask = in_vocab & (np.arange(256) != _PAD_BYTE)
    initial = zero_states(network, len(text_ids)) + np.inf
    final = zero_states(network, len(text_ids))
    window_sums = np.zeros((len(text_ids), len(network.bias)))
    for batch in _split_into_batches(np.arange(len(text_ids))):
        tails = _encode_bidirectional(
            np.vstack([windows[:_GUESS_BYTES, batch], windows[-_GUESS_BYTES:, batch]])
        )[_GUESS_BYTES:]
        final[:, batch] = deque(_steps(network, tails, final[:, batch]), maxlen=1)[
            0
        ].state
    while True:
        propagated = _propagate_states(final, text_ids)
        if not len(
            stale := np.flatnonzero(
                np.abs(propagated - initial).max(axis=(0, 2)) > _STATE_TOLERANCE
            )
        ):
            break
        for batch in _split_into_batches(stale):
            batch_windows, initial[:, batch] = (
                np.ascontiguousarray(windows[:, batch]),
                propagated[:, batch],
            )
            steps = _steps(
                network,
                _encode_bidirectional(batch_windows),
                propagated.take(batch, axis=1),
            )
            probabilities, final[:, batch] = _predict_positions(
                network, steps, batch_windows.shape
            )
            probabilities *= byte_mask[batch_windows][:, None]
            window_sums[batch] = probabilities.sum(axis=0).T
    text_sums = np.zeros((len(texts), len(network.bias)))
    np.add.at(text_sums, text_ids, window_sums)
    return text_sums / np.maximum(list(map(len, texts)), 1)[:, None]


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return [
        indices[start : start + _WINDOW_BATCH_SIZE]
        for start in range(0, len(indices), _WINDOW_BATCH_SIZE)
    ]


def _propagate_states(final: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return each window's initial states, taken from the final states of its neighbours in the same text."""
    initial = np.zeros_like(final)
    same_text = (text_ids[1:] == text_ids[:-1])[:, None]
    initial[0, 1:], initial[1, :-1] = (
        final[0, :-1] * same_text,
        final[1, 1:] * same_text,
    )
    return initial


def loss_and_gradient(
    network: GruNetwork,
    windows: np.ndarray,
    labels: np.ndarray,
    initial_states: np.ndarray,
) -> tuple[float, GruNetwork, np.ndarray]:
    """Return the mean cross-entropy of all positions against their window's label, its gradient by backpropagation
    through time, and the windows' final hidden states."""
    steps = list(_steps(network, _encode_bidirectional(windows), initial_states))
    probabilities, final_states = _predict_positions(network, steps, windows.shape)
    is_text = windows != _PAD_BYTE
    loss_weights = (is_text / is_text.sum()).astype(probabilities.dtype)[:, None]
    one_hot = np.arange(len(network.bias))[:, None] == labels
    loss = -(loss_weights * one_hot * np.log(probabilities + 1e-30)).sum()

    d_logits = loss_weights * (probabilities - one_hot)
    d_scores = np.stack([d_logits, d_logits[::-1]], axis=1)
    d_recurrent = np.zeros_like(network.recurrent)
    d_outputs = np.zeros_like(network.outputs)
    d_state, d_gates = 0, []
    for (state, prev_state, (update, reset, candidate), hidden_proj), d_score in zip(
        reversed(steps), d_scores[::-1]
    ):
        d_outputs += d_score @ state
        d_state = d_state + d_score.mT @ network.outputs
        d_candidate_out = d_state * (1 - update)
        d_candidate = d_candidate_out * (1 - candidate * candidate)
        d_update = d_candidate_out * update * (prev_state - candidate)
        d_reset = d_candidate * hidden_proj * reset * (1 - reset)
        d_gates.append((d_update, d_reset, d_candidate))
        d_hidden_proj = np.stack([d_update, d_reset, d_candidate * reset])
        d_recurrent += prev_state.mT @ d_hidden_proj
        d_state = d_state * update + (d_hidden_proj @ network.recurrent.mT).sum(axis=0)

    flat_idx = (
        np.arange(network.inputs.size)
        .reshape(network.inputs.shape)
        .take(_encode_bidirectional(windows)[::-1], axis=1)
    )
    d_inputs = np.bincount(
        flat_idx.swapaxes(0, 1).ravel(), np.array(d_gates).ravel(), network.inputs.size
    )
    d_bias = d_logits.sum(axis=(0, 2))[:, None]
    return (
        loss,
        GruNetwork(
            d_inputs.reshape(network.inputs.shape), d_recurrent, d_outputs, d_bias
        ),
        final_states,
    )


def train(
    texts: list[bytes], labels: np.ndarray, units: int, updates: int, seed: int
) -> GruNetwork:
    """Fit a network to texts labelled 0, 1, ... using Adam, with batches of 64 windows and a decaying learning rate.

    Most windows start from the final state of a random window in the previous batch. This teaches the network to
    detect a change of language instead of sticking with the first one it sees.
    """
    rng = np.random.default_rng(seed)
    network = init_network(labels.max() + 1, units, rng)
    windows, text_ids = split_into_windows(texts, EXAMPLE_BYTES)
    states = zero_states(network, 64)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, updates + 1):
        batch = rng.integers(len(text_ids), size=64)
        states = rng.permutation(states, axis=1)
        states[:, ::4] = 0
        _, gradients, states = loss_and_gradient(
            network, windows[:, batch], labels[text_ids[batch]], states
        )
        learning_rate = (
            0.04
            * (1 - step / (updates + 1))
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(
            network, gradients, first_moments, second_moments
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
    return network
