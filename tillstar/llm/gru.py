"""A bidirectional GRU with attention pooling and backpropagation, implemented in NumPy.

Inputs have shape (time step, feature, batch). Both directions run in one loop: internal arrays
have a direction axis, where index 1 processes the time steps in reverse.
"""

from typing import NamedTuple

import numpy as np

from tillstar.llm.training import sigmoid, softmax


class ForwardCache(NamedTuple):
    """The logits of a forward pass and the intermediate values needed for backpropagation."""

    logits: np.ndarray
    inputs: np.ndarray
    steps: list[tuple[np.ndarray, ...]]
    states: np.ndarray
    attention: np.ndarray
    verdicts: np.ndarray


class AttentiveGru:
    """A bidirectional GRU with attention pooling that outputs one logit per sequence."""

    def __init__(self, n_features: int, n_hidden: int, rng: np.random.Generator):
        self.hidden = n_hidden
        # The three row blocks correspond to the update gate, reset gate and candidate state.
        weights = {
            "input": rng.normal(0, n_features**-0.5, (2, 3 * n_hidden, n_features)),
            "recurrent": rng.normal(
                0, 0.5 * n_hidden**-0.5, (2, 3 * n_hidden, n_hidden)
            ),
            "bias": np.zeros((2, 3 * n_hidden, 1)),
            "attention": np.zeros(2 * n_hidden),
            "output": np.zeros(2 * n_hidden),
            "offset": np.zeros(1),
        }
        self.weights = {
            name: value.astype(np.float32) for name, value in weights.items()
        }

    def forward(self, inputs: np.ndarray, remember: bool = False) -> ForwardCache:
        """Run the forward pass. Set ``remember`` to cache per-step activations for ``backward``."""
        weights, n_hidden = self.weights, self.hidden
        seq_len, _, batch_size = inputs.shape
        inputs = np.stack([inputs, inputs[::-1]], axis=1)
        state = np.zeros((2, n_hidden, batch_size), inputs.dtype)
        states = np.empty((seq_len, 2 * n_hidden, batch_size), inputs.dtype)
        steps = []
        for step in range(seq_len):
            input_proj = weights["input"] @ inputs[step] + weights["bias"]
            hidden_proj = weights["recurrent"] @ state
            gates = sigmoid(input_proj[:, :-n_hidden] + hidden_proj[:, :-n_hidden])
            update = gates[:, :n_hidden]
            reset = gates[:, n_hidden:]
            candidate = np.tanh(
                input_proj[:, -n_hidden:] + reset * hidden_proj[:, -n_hidden:]
            )
            if remember:
                steps.append(
                    (state, update, reset, candidate, hidden_proj[:, -n_hidden:])
                )
            state = state + update * (candidate - state)
            states[step, :n_hidden], states[-1 - step, n_hidden:] = state

        attention = softmax(weights["attention"] @ states, axis=0)
        # The output layer is linear, so it can be applied before the states are pooled.
        step_logits = weights["output"] @ states
        logits = (attention * step_logits).sum(axis=0) + weights["offset"]
        return ForwardCache(logits, inputs, steps, states, attention, step_logits)

    def backward(
        self, cache: ForwardCache, d_logits: np.ndarray
    ) -> tuple[dict, np.ndarray]:
        """Return the weight and input gradients, given the loss gradient for each logit."""
        weights, n_hidden = self.weights, self.hidden
        d_step_logits = d_logits * cache.attention
        d_attention_scores = d_step_logits * (
            cache.verdicts - cache.logits + weights["offset"]
        )
        gradients = {
            "offset": d_logits.sum(keepdims=True),
            "output": np.einsum("sn,shn->h", d_step_logits, cache.states),
            "attention": np.einsum("sn,shn->h", d_attention_scores, cache.states),
            "recurrent": np.zeros_like(weights["recurrent"]),
        }
        d_states = (
            d_step_logits[:, None] * weights["output"][:, None]
            + d_attention_scores[:, None] * weights["attention"][:, None]
        )
        d_states = np.stack([d_states[:, :n_hidden], d_states[::-1, n_hidden:]], axis=1)

        d_state, d_input_proj = 0, []
        for d_output, step in zip(d_states[::-1], reversed(cache.steps)):
            prev_state, update, reset, candidate, hidden_proj = step
            d_state = d_state + d_output
            d_candidate = d_state * update * (1 - candidate**2)
            d_update = d_state * (candidate - prev_state) * update * (1 - update)
            d_reset = d_candidate * hidden_proj * reset * (1 - reset)
            d_input_proj.append(
                np.concatenate([d_update, d_reset, d_candidate], axis=1)
            )
            d_hidden_proj = np.concatenate(
                [d_update, d_reset, d_candidate * reset], axis=1
            )
            gradients["recurrent"] += d_hidden_proj @ prev_state.mT
            d_state = d_state * (1 - update) + weights["recurrent"].mT @ d_hidden_proj

        d_input_proj = np.stack(d_input_proj[::-1])
        gradients["input"] = (d_input_proj @ cache.inputs.mT).sum(axis=0)
        gradients["bias"] = d_input_proj.sum(axis=(0, 3))[..., None]
        d_inputs = weights["input"].mT @ d_input_proj
        return gradients, d_inputs[:, 0] + d_inputs[::-1, 1]
