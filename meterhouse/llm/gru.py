"""A bidirectional GRU (Cho et al., 2014) that classifies every byte in a window.

Windows are the columns of a token ID matrix, so each time step is vectorized over all windows and both directions.
Gates use (1 + tanh(a)) / 2, which equals sigmoid(2a) and is faster to compute in NumPy.
"""

from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Pads a window after the end of its text. Padding leaves the hidden state unchanged and is not classified.
PAD_TOKEN_ID = 256

_RESET, _KEEP, _CANDIDATE = range(3)
_GATE_SATURATION = 1e4
_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters: `hidden` units per direction, the number of Adam `steps`, and `batch` windows per step.

    The defaults suit a handful of classes. Dozens of classes need more units and more steps.
    """

    hidden: int = 8
    steps: int = 300
    batch: int = 32
    learning_rate: float = 0.03
    seed: int = 0


class Network(NamedTuple):
    """The GRU's weights, or their gradients."""

    inputs: np.ndarray  # axes: (gate, direction * token, unit)
    recurrent: np.ndarray  # axes: (gate, direction, unit, unit)
    outputs: np.ndarray  # axes: (direction, unit, class)
    bias: np.ndarray  # axes: (class,)

    @classmethod
    def random(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        input_weights = rng.normal(0, 0.3, (3, 2, PAD_TOKEN_ID + 1, hidden_size))
        # Bias the update gate so units start with different timescales, from one byte to a few words.
        input_weights[_KEEP] += np.linspace(-0.5, 1.5, hidden_size)
        input_weights[_KEEP, :, PAD_TOKEN_ID] = _GATE_SATURATION
        recurrent_weights = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        output_weights = rng.normal(0, 0.1, (2, hidden_size, num_classes))
        weights = (
            input_weights.reshape(3, -1, hidden_size),
            recurrent_weights,
            output_weights,
            np.zeros(num_classes),
        )
        return cls(*(array.astype(dtype) for array in weights))

    def label(self, token_ids: np.ndarray) -> np.ndarray:
        """Predict (class, time, window) probabilities from (time, window) token IDs. Padding gets all zeros."""
        return self._classify(self._run(_bidirectional_indices(token_ids)), token_ids)

    def gradients(self, token_ids: np.ndarray, targets: np.ndarray) -> "Network":
        """Compute gradients of the mean per-position cross-entropy loss using backpropagation through time."""
        input_indices = _bidirectional_indices(token_ids)
        cache = []
        states = self._run(input_indices, cache)
        is_text = token_ids != PAD_TOKEN_ID
        d_logits = self._classify(states, token_ids).transpose(1, 2, 0)
        d_logits[*np.indices(targets.shape), targets] -= is_text
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1) / int(is_text.sum())

        d_outputs = d_logits @ self.outputs.mT
        recurrent_transposed = self.recurrent.mT.copy()
        d_input_proj = np.empty((len(token_ids), 3, *states.shape[1:]), states.dtype)
        d_hidden_proj = np.empty_like(d_input_proj)
        d_state = np.zeros_like(states[0])
        for t, ((reset_gate, update_gate, hidden_proj), candidate) in reversed(
            list(enumerate(cache))
        ):
            d_state = d_state + d_outputs[t]
            d_candidate = d_state * (1 - update_gate) * (1 - candidate**2)
            d_reset = d_candidate * hidden_proj * 2 * reset_gate * (1 - reset_gate)
            d_update = (
                d_state * (states[t] - candidate) * 2 * update_gate * (1 - update_gate)
            )
            d_input_proj[t] = d_reset, d_update, d_candidate
            d_hidden_proj[t] = d_reset, d_update, d_candidate * reset_gate
            d_state = d_state * update_gate + (
                d_hidden_proj[t] @ recurrent_transposed
            ).sum(axis=0)

        unique_indices, inverse = np.unique(input_indices.ravel(), return_inverse=True)
        input_grads = np.zeros_like(self.inputs)
        grads_by_gate = d_input_proj.swapaxes(0, 1).reshape(3, input_indices.size, -1)
        input_grads[:, unique_indices] = (
            np.eye(len(unique_indices), dtype=input_grads.dtype)[inverse].T
            @ grads_by_gate
        )
        recurrent_grads = (states[:-1, None].mT @ d_hidden_proj).sum(axis=0)
        return Network(
            input_grads,
            recurrent_grads,
            (states[1:].mT @ d_logits).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 1)),
        )

    def _run(self, input_indices: np.ndarray, cache: list | None = None) -> np.ndarray:
        """Run the forward pass and return (time, direction, window, unit) hidden states, starting with a zero state.

        If `cache` is given, each step's activations are appended to it for backpropagation.
        """
        states = np.empty(
            (len(input_indices) + 1, *input_indices.shape[1:], self.inputs.shape[-1]),
            self.inputs.dtype,
        )
        states[0] = 0
        for step_indices, prev_state, next_state in zip(
            input_indices, states, states[1:], strict=False
        ):
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = prev_state @ self.recurrent
            gates = hidden_proj[:_CANDIDATE]
            candidate = input_proj[_CANDIDATE]
            gates += input_proj[:_CANDIDATE]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(prev_state, candidate, out=next_state)
            next_state *= gates[_KEEP]
            next_state += candidate
            if cache is not None:
                cache.append((hidden_proj, candidate))
        return states

    def _classify(self, states: np.ndarray, token_ids: np.ndarray) -> np.ndarray:
        forward, backward = (self.outputs.mT @ states[1:].mT).transpose(1, 2, 0, 3)
        logits = np.ascontiguousarray(
            forward + backward[:, ::-1] + self.bias[:, None, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=0))
        return exp_logits * ((token_ids != PAD_TOKEN_ID) / exp_logits.sum(axis=0))


def train(
    token_ids: np.ndarray,
    targets: np.ndarray,
    num_classes: int,
    config: TrainingConfig = TrainingConfig(),
) -> Network:
    """Train a network on (time, window) token IDs, with one target class per window.

    About half of the windows in a batch have their prefix replaced with another window's, so the network learns
    class boundaries.
    """
    rng = np.random.default_rng(config.seed)
    timesteps = np.arange(len(token_ids))[:, None]
    network = Network.random(config.hidden, num_classes, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, config.steps + 1):
        prefix_idx, suffix_idx = rng.integers(len(targets), size=(2, config.batch))
        window_idx = np.where(
            timesteps < rng.integers(-len(timesteps), len(timesteps), config.batch),
            prefix_idx,
            suffix_idx,
        )
        gradients = network.gradients(
            token_ids[timesteps, window_idx], targets[window_idx]
        )
        clip_scale = 1 / max(
            1.0, float(np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        )
        step_size = config.learning_rate * min(1, 2 * (1 - (step - 1) / config.steps))
        step_size *= (1 - _SCALE_MOMENTUM**step) ** 0.5 / (1 - _MOMENTUM**step)
        for weights, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            first_moment += (1 - _MOMENTUM) * (clip_scale * gradient - first_moment)
            second_moment += (1 - _SCALE_MOMENTUM) * (
                (clip_scale * gradient) ** 2 - second_moment
            )
            weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network


def _bidirectional_indices(token_ids: np.ndarray) -> np.ndarray:
    """Return (time, direction, window) row indices into the input weights. The second direction is time-reversed."""
    return np.stack([token_ids, token_ids[::-1] + PAD_TOKEN_ID + 1], axis=1).astype(
        np.intp
    )
