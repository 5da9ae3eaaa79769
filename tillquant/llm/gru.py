"""A bidirectional GRU for per-byte classification, trained with backpropagation through time.

Input tokens have shape (time steps, batch size), so each step is vectorized over many text windows. Weights are a dict
of arrays. Except for the bias, their first axis is the direction; the input and recurrent weights have the gate as their
second axis.
"""

from collections.abc import Iterator

import numpy as np

PADDING = 256

Weights = dict[str, np.ndarray]

_UPDATE, _RESET, _CANDIDATE = range(3)
_DIRECTIONS = (slice(None), slice(None, None, -1))


def init_weights(hidden_size: int, n_classes: int, rng: np.random.Generator) -> Weights:
    """Initialize random weights. Padding closes the update gate, so it preserves the state and gets no gradient."""
    weights = {
        "input": rng.normal(0, 0.1, (2, 3, PADDING + 1, hidden_size)),
        "recurrent": rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (2, 3, hidden_size, hidden_size)
        ),
        "output": rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_classes, hidden_size)),
        "bias": np.zeros((n_classes, 1)),
    }
    # Start with a negative update gate bias so that the hidden state is retained for longer.
    weights["input"][:, _UPDATE] -= 1
    weights["input"][:, _UPDATE, PADDING] = -30
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_position_probabilities(weights: Weights, tokens: np.ndarray) -> np.ndarray:
    """Return class probabilities with shape (classes, time steps, batch size)."""
    states = np.empty(
        (2, *tokens.shape, weights["recurrent"].shape[-1]), weights["recurrent"].dtype
    )
    for direction, time_order in enumerate(_DIRECTIONS):
        for out, (state, _) in zip(
            states[direction, time_order],
            _forward_steps(weights, direction, tokens[time_order]),
        ):
            out[:] = state
    return _class_probabilities(weights, states).reshape(-1, *tokens.shape)


def loss_and_gradients(
    weights: Weights, tokens: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Return the mean cross-entropy over non-padding bytes and its gradients. Each byte takes its sequence's label."""
    caches = [
        list(_forward_steps(weights, direction, tokens[time_order]))
        for direction, time_order in enumerate(_DIRECTIONS)
    ]
    states = np.stack(
        [
            np.stack([state for state, _ in cache])[time_order]
            for cache, time_order in zip(caches, _DIRECTIONS)
        ]
    )
    hidden_size = states.shape[-1]

    logit_grads = _class_probabilities(weights, states)
    target_indices = (np.tile(labels, len(tokens)), np.arange(tokens.size))
    loss_weights = (tokens != PADDING).ravel() / (tokens != PADDING).sum()
    loss = -float(np.log(logit_grads[target_indices] + 1e-30) @ loss_weights)
    logit_grads[target_indices] -= 1
    logit_grads *= loss_weights

    state_grads = (logit_grads.T @ weights["output"]).reshape(states.shape)
    direction_grads = [
        _backprop_through_time(
            weights,
            direction,
            tokens[time_order],
            caches[direction],
            state_grads[direction, time_order],
        )
        for direction, time_order in enumerate(_DIRECTIONS)
    ]
    return loss, {
        "input": np.stack([input_grad for input_grad, _ in direction_grads]),
        "recurrent": np.stack(
            [recurrent_grad for _, recurrent_grad in direction_grads]
        ),
        "output": logit_grads @ states.reshape(2, -1, hidden_size),
        "bias": logit_grads.sum(axis=1, keepdims=True),
    }


def train(
    tokens: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    n_steps: int,
    seed: int,
    batch_size: int = 64,
) -> Weights:
    """Fit weights using Adam with linear learning rate decay and class-balanced batch sampling."""
    rng = np.random.default_rng(seed)
    class_counts = np.bincount(labels)
    weights = init_weights(hidden_size, len(class_counts), rng)
    first_moment, second_moment = (
        {name: np.zeros_like(values) for name, values in weights.items()}
        for _ in range(2)
    )
    for step in range(1, n_steps + 1):
        batch = rng.choice(
            len(labels), batch_size, p=1 / (class_counts[labels] * len(class_counts))
        )
        _, gradients = loss_and_gradients(weights, tokens[:, batch], labels[batch])
        grad_norm = np.sqrt(
            sum(np.square(gradient).sum() for gradient in gradients.values())
        )
        learning_rate = (
            0.05 * (1.02 - step / n_steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for name, gradient in gradients.items():
            gradient = gradient / max(grad_norm, 1)
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (np.square(gradient) - second_moment[name])
            weights[name] -= (
                learning_rate
                * first_moment[name]
                / (np.sqrt(second_moment[name]) + 1e-6)
            )
    return weights


def _forward_steps(
    weights: Weights, direction: int, tokens: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hidden state and the three gate activations after each time step."""
    embeddings = weights["input"][direction]
    recurrent = weights["recurrent"][direction]
    state = np.zeros((tokens.shape[1], embeddings.shape[-1]), embeddings.dtype)
    for step_tokens in tokens:
        gates = embeddings.take(step_tokens, axis=1)
        sigmoids = gates[:_CANDIDATE]
        candidate = gates[_CANDIDATE]
        sigmoids += state @ recurrent[:_CANDIDATE]
        np.tanh(sigmoids, out=sigmoids)
        sigmoids += 1
        sigmoids *= 0.5
        candidate += (gates[_RESET] * state) @ recurrent[_CANDIDATE]
        np.tanh(candidate, out=candidate)
        state = state + gates[_UPDATE] * (candidate - state)
        yield state, gates


def _class_probabilities(weights: Weights, states: np.ndarray) -> np.ndarray:
    """Apply the output layer and softmax, returning an array of shape (classes, positions)."""
    logits = weights["bias"] + sum(
        w @ s.reshape(-1, s.shape[-1]).T for w, s in zip(weights["output"], states)
    )
    logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits /= logits.sum(axis=0)
    return logits


def _backprop_through_time(
    weights: Weights,
    direction: int,
    tokens: np.ndarray,
    cache: list,
    state_grads: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute one direction's input and recurrent weight gradients from the loss gradient at each hidden state."""
    transposed = weights["recurrent"][direction].transpose(0, 2, 1).copy()
    prev_states = np.stack(
        [np.zeros_like(state_grads[0]), *(state for state, _ in cache[:-1])]
    )
    update, reset, candidate = np.stack([gates for _, gates in cache], axis=1)
    # Start from each gate's local derivative; the loop below multiplies in the upstream gradient.
    d_update = (candidate - prev_states) * 2 * update * (1 - update)
    d_reset = prev_states * 2 * reset * (1 - reset)
    gate_grads = np.stack([d_update, d_reset, update * (1 - candidate**2)])
    hidden_grad = np.zeros_like(prev_states[0])
    for t in reversed(range(len(tokens))):
        hidden_grad = hidden_grad + state_grads[t]
        gate_grads[_UPDATE, t] *= hidden_grad
        gate_grads[_CANDIDATE, t] *= hidden_grad
        reset_state_grad = gate_grads[_CANDIDATE, t] @ transposed[_CANDIDATE]
        gate_grads[_RESET, t] *= reset_state_grad
        grad_via_gates = (gate_grads[:_CANDIDATE, t] @ transposed[:_CANDIDATE]).sum(
            axis=0
        )
        hidden_grad = (
            hidden_grad * (1 - update[t]) + reset_state_grad * reset[t] + grad_via_gates
        )

    gate_grads = gate_grads.reshape(3, tokens.size, -1)
    recurrent_inputs = np.stack(
        [prev_states, prev_states, reset * prev_states]
    ).reshape(gate_grads.shape)
    embedding_grads = [
        [np.bincount(tokens.ravel(), unit, PADDING + 1) for unit in gate.T]
        for gate in gate_grads
    ]
    return (
        np.transpose(embedding_grads, (0, 2, 1)),
        recurrent_inputs.transpose(0, 2, 1) @ gate_grads,
    )
