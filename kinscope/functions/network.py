"""NumPy autoencoder forward pass, backpropagation and Adam updates for the rows in one task."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from kinscope.rules import EMBEDDING_WIDTH

# Hidden layer widths of the encoder; the decoder mirrors them.
HIDDEN_WIDTHS = (128, 64)
# These two layers are linear; all others use ReLU.
LATENT_LAYER = 3
OUTPUT_LAYER = 6

# Adam's moment decay rates (beta1, beta2), and the epsilon that prevents division by zero.
ADAM_DECAY = (0.9, 0.999)
ADAM_EPSILON = 1e-8

# Inference runs in zero-padded batches of this size. Every row then takes the same BLAS code
# path, so identical inputs produce bitwise-identical outputs.
GROUP_ROWS = 192


@dataclass(frozen=True, eq=False)
class Autoencoder:
    """An autoencoder with six dense layers, storing all weights and biases in one flat vector."""

    widths: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def random(
        cls, input_dim: int, latent_dim: int = EMBEDDING_WIDTH, seed: int = 0
    ) -> "Autoencoder":
        """Create an untrained model, initializing each layer uniformly in +/- 1 / sqrt(fan_in)."""
        widths = (
            input_dim,
            *HIDDEN_WIDTHS,
            latent_dim,
            *reversed(HIDDEN_WIDTHS),
            input_dim,
        )
        rng = np.random.default_rng(seed)
        layers = [
            rng.uniform(-1, 1, (n + 1) * m) / np.sqrt(n) for n, m in pairwise(widths)
        ]
        return cls(widths, np.concatenate(layers))

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer's parameters: one weight row per input, then a bias row."""
        views, start = [], 0
        for n, m in pairwise(self.widths):
            views.append(self.parameters[start : start + (n + 1) * m].reshape(n + 1, m))
            start += views[-1].size
        return views

    def encode(self, rows: np.ndarray) -> np.ndarray:
        """Return the latent vector for each row without running the decoder."""
        return self._output_of(LATENT_LAYER, rows)

    def reconstruct(self, rows: np.ndarray) -> np.ndarray:
        """Reconstruct the rows by running the encoder and decoder."""
        return self._output_of(OUTPUT_LAYER, rows)

    def loss_and_gradient(
        self, rows: np.ndarray, dropout_mask: np.ndarray | None = None
    ) -> tuple[float, np.ndarray]:
        """Return the reconstruction loss summed over rows and features, and its flat gradient.

        `dropout_mask` multiplies the first layer's output and has one row per unit.
        """
        layers = self.layers()
        activations = _forward(layers, rows, dropout_mask)
        error = activations[-1][:-1] - activations[0][:-1]
        delta = error.clip(-1, 1)
        gradient = np.empty_like(self.parameters)
        layer_gradients = Autoencoder(self.widths, gradient).layers()
        for layer_num in range(OUTPUT_LAYER, 0, -1):
            if layer_num not in (LATENT_LAYER, OUTPUT_LAYER):
                delta *= activations[layer_num][:-1] > 0
            if layer_num == 1 and dropout_mask is not None:
                delta *= dropout_mask
            np.dot(
                activations[layer_num - 1], delta.T, out=layer_gradients[layer_num - 1]
            )
            if layer_num > 1:
                delta = layers[layer_num - 1][:-1].dot(delta)
        return float(smooth_l1(error).sum()), gradient

    def _output_of(self, layer_num: int, rows: np.ndarray) -> np.ndarray:
        layers = self.layers()[:layer_num]
        padded = np.pad(rows, ((0, -len(rows) % GROUP_ROWS), (0, 0)))
        output = np.empty((len(padded), self.widths[layer_num]))
        for start in range(0, len(padded), GROUP_ROWS):
            batch = slice(start, start + GROUP_ROWS)
            output[batch] = _forward(layers, padded[batch])[-1][:-1].T
        return output[: len(rows)]


def _forward(
    layers: list[np.ndarray], rows: np.ndarray, dropout_mask: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return the input and each layer's activations: one row per unit, then a bias row of ones."""
    activations = [np.ones((rows.shape[1] + 1, len(rows)), rows.dtype)]
    activations[0][:-1] = rows.T
    for layer_num, layer in enumerate(layers, start=1):
        activation = np.ones((layer.shape[1] + 1, len(rows)), rows.dtype)
        output = np.dot(layer.T, activations[-1], out=activation[:-1])
        if layer_num not in (LATENT_LAYER, OUTPUT_LAYER):
            np.maximum(output, 0, out=output)
        if layer_num == 1 and dropout_mask is not None:
            output *= dropout_mask
        activations.append(activation)
    return activations


def smooth_l1(error: np.ndarray) -> np.ndarray:
    """Return the elementwise smooth L1 loss: 0.5 * error**2 if |error| < 1, else |error| - 0.5."""
    clipped = error.clip(-1, 1)
    return clipped * (error - 0.5 * clipped)


def adam_update(
    state: np.ndarray,
    gradient: np.ndarray,
    step: int,
    learning_rate: float,
    weight_decay: float,
) -> None:
    """Apply Adam update number `step` in place. The rows of `state` are parameters and moments."""
    parameters, first_moment, second_moment = state
    beta1, beta2 = ADAM_DECAY
    total_gradient = weight_decay * parameters
    total_gradient += gradient
    first_moment *= beta1
    first_moment += (1 - beta1) * total_gradient
    # From here on, `total_gradient` is reused as the only scratch buffer.
    total_gradient *= total_gradient
    total_gradient *= 1 - beta2
    second_moment *= beta2
    second_moment += total_gradient
    bias_correction = (1 - beta2**step) ** 0.5
    denominator = np.sqrt(second_moment, out=total_gradient)
    denominator += ADAM_EPSILON * bias_correction
    update = np.divide(first_moment, denominator, out=total_gradient)
    update *= learning_rate * bias_correction / (1 - beta1**step)
    parameters -= update
