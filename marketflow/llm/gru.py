"""A NumPy implementation of a bidirectional GRU with attention pooling, including backpropagation.

Cells follow Cho et al. (2014) and pooling follows Yang et al. (2016). Arrays are indexed by time step first and window
last, so per-step operations run over contiguous memory. Both directions are computed in the same vectorized operations.
"""

import numpy as np

from marketflow.llm.classifiers import Weights, sigmoid


def init_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights. Each direction's matrices stack update gate, reset gate and candidate state rows."""
    weights = {
        "input": rng.normal(0, input_size**-0.5, (2, 3 * hidden_size, input_size)),
        "recurrent": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, 3 * hidden_size, hidden_size)
        ),
        "gate_bias": np.zeros((2, 3 * hidden_size, 1)),
        "attention": rng.normal(0, 0.1, 2 * hidden_size),
        "output": rng.normal(0, 0.1, 2 * hidden_size),
        "bias": np.zeros(1),
    }
    # Initialize the update gate biases for memory timescales of about 1 to 50 steps.
    weights["gate_bias"][:, :hidden_size, 0] = np.linspace(2, -4, hidden_size)
    return {name: values.astype(np.float32) for name, values in weights.items()}


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


class ForwardPass:
    """A forward pass over ``inputs`` (step, feature, window). ``logits`` holds the output for each window.

    Steps where ``mask`` (step, window) is false leave the hidden state unchanged and get zero attention. If
    ``learning`` is true, gate activations are cached for :meth:`gradients`.
    """

    def __init__(
        self,
        weights: Weights,
        inputs: np.ndarray,
        mask: np.ndarray,
        learning: bool = False,
    ):
        units, (n_steps, _, n_windows) = weights["recurrent"].shape[2], inputs.shape
        self._weights = weights
        self._inputs = _stack_bidirectional(inputs)
        self._gates = []
        self._states = np.zeros((n_steps + 1, 2, units, n_windows), inputs.dtype)
        update_mask = _stack_bidirectional(mask.astype(inputs.dtype))[:, :, None]
        for step, state in enumerate(self._states[:-1]):
            x_proj = weights["input"] @ self._inputs[step] + weights["gate_bias"]
            h_proj = weights["recurrent"] @ state
            gates = sigmoid(x_proj[:, : 2 * units] + h_proj[:, : 2 * units])
            update = gates[:, :units] * update_mask[step]
            reset = gates[:, units:]
            recurrent = h_proj[:, 2 * units :]
            candidate = np.tanh(x_proj[:, 2 * units :] + reset * recurrent)
            self._states[step + 1] = state + update * (candidate - state)
            if learning:
                self._gates.append((update, reset, recurrent, candidate))

        self._contexts = np.concatenate(
            [self._states[1:, 0], self._states[:0:-1, 1]], axis=1
        )
        scores = np.where(mask, weights["attention"] @ self._contexts, -1e30)
        self._attention = np.exp(scores - scores.max(axis=0))
        self._attention /= self._attention.sum(axis=0)
        self._pooled = np.einsum("sw,sfw->fw", self._attention, self._contexts)
        self.logits = weights["output"] @ self._pooled + weights["bias"]

    def gradients(self, grad_logits: np.ndarray) -> tuple[Weights, np.ndarray]:
        """Backpropagate ``grad_logits`` through time and return the loss gradients for the weights and inputs."""
        weights = self._weights
        units = self._states.shape[2]
        grad_pooled = np.outer(weights["output"], grad_logits)
        grad_scores = self._attention * np.einsum(
            "fw,sfw->sw", grad_pooled, self._contexts - self._pooled
        )
        grad_contexts = (
            self._attention[:, None] * grad_pooled
            + grad_scores[:, None] * weights["attention"][:, None]
        )
        grad_outputs = np.stack(
            [grad_contexts[:, :units], grad_contexts[::-1, units:]], axis=1
        )

        grad_x_proj, grad_h_proj = np.empty(
            (2, len(self._gates), 2, 3 * units, len(grad_logits)), self._states.dtype
        )
        grad_state = np.zeros_like(self._states[0])
        for step, (update, reset, recurrent, candidate) in reversed(
            list(enumerate(self._gates))
        ):
            grad_state = grad_state + grad_outputs[step]
            grad_update = (
                grad_state * (candidate - self._states[step]) * update * (1 - update)
            )
            grad_candidate = grad_state * update * (1 - candidate**2)
            grad_reset = grad_candidate * recurrent * reset * (1 - reset)
            grad_x_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate], axis=1
            )
            grad_h_proj[step] = np.concatenate(
                [grad_update, grad_reset, grad_candidate * reset], axis=1
            )
            grad_state = (
                grad_state * (1 - update)
                + weights["recurrent"].swapaxes(1, 2) @ grad_h_proj[step]
            )

        grad_weights = {
            "input": (grad_x_proj @ self._inputs.swapaxes(2, 3)).sum(axis=0),
            "recurrent": (grad_h_proj @ self._states[:-1].swapaxes(2, 3)).sum(axis=0),
            "gate_bias": grad_x_proj.sum(axis=(0, 3))[:, :, None],
            "attention": np.einsum("sw,sfw->f", grad_scores, self._contexts),
            "output": self._pooled @ grad_logits,
            "bias": grad_logits.sum(keepdims=True),
        }
        grad_inputs = weights["input"].swapaxes(1, 2) @ grad_x_proj
        return grad_weights, grad_inputs[:, 0] + grad_inputs[::-1, 1]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one optimization step, changing each weight by up to about ``learning_rate``."""
        self._steps += 1
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.99**self._steps)) + 1e-8
            self._weights[name] -= (
                learning_rate * first_moment / (1 - 0.9**self._steps) / denominator
            )
