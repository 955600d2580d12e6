"""Multiple-instance learning with gated attention.

See Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning" (2018). Labels apply to
bags rather than individual instances. The network embeds each instance, computes its attention weight,
and classifies the weighted mean of the embeddings.
"""

from typing import NamedTuple

import numpy as np

from clickwake.llm.texts import sizes_to_offsets, concat_ranges

_EMBEDDING_SIZE = 32
_ATTENTION_SIZE = 16
_BATCH_SIZE = 64
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-4


class Bags(NamedTuple):
    """Instance features, one row each and contiguous by bag, and the size of each bag. Bags must be non-empty."""

    features: np.ndarray
    sizes: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-instance values within each bag."""
        return np.add.reduceat(values, sizes_to_offsets(self.sizes)[:-1])

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Repeat each per-bag value for every instance in the bag."""
        return np.repeat(values, self.sizes, axis=0)


class Activations(NamedTuple):
    """Forward-pass outputs: four per-instance arrays followed by two per-bag arrays."""

    embedded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


class Network(NamedTuple):
    """The weights of each layer. The last row of a matrix is the layer's bias."""

    encoder: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    relevance: np.ndarray
    classifier: np.ndarray

    @classmethod
    def untrained(cls, feature_count: int, rng: np.random.Generator) -> "Network":
        def init_layer(input_dim: int, *output_dims: int) -> np.ndarray:
            return rng.normal(
                0, input_dim**-0.5, (input_dim + 1, *output_dims)
            ).astype(np.float32)

        return cls(
            init_layer(feature_count, _EMBEDDING_SIZE),
            init_layer(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            init_layer(_EMBEDDING_SIZE, _ATTENTION_SIZE),
            init_layer(_ATTENTION_SIZE),
            init_layer(_EMBEDDING_SIZE),
        )

    def forward(self, bags: Bags) -> Activations:
        embedded = np.tanh(_apply_linear_layer(self.encoder, bags.features))
        content = np.tanh(_apply_linear_layer(self.content, embedded))
        gate = _sigmoid(_apply_linear_layer(self.gate, embedded))
        logits = _apply_linear_layer(self.relevance, content * gate)
        exp_logits = np.exp(
            logits
            - bags.spread(
                np.maximum.reduceat(logits, sizes_to_offsets(bags.sizes)[:-1])
            )
        )
        attention = exp_logits / bags.spread(bags.total(exp_logits))
        pooled = bags.total(attention[:, None] * embedded)
        return Activations(
            embedded,
            content,
            gate,
            attention,
            pooled,
            _sigmoid(_apply_linear_layer(self.classifier, pooled)),
        )

    def gradient(self, bags: Bags, labels: np.ndarray) -> "Network":
        """Backpropagate the mean cross-entropy loss over the bags and return each layer's gradient."""
        embedded, content, gate, attention, pooled, score = self.forward(bags)
        grad_score = (score - labels) / len(labels)
        grad_pooled = bags.spread(np.outer(grad_score, self.classifier[:-1]))
        grad_relevance = attention * (
            grad_pooled * (embedded - bags.spread(pooled))
        ).sum(axis=1)
        grad_product = np.outer(grad_relevance, self.relevance[:-1])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_embedded = (
            attention[:, None] * grad_pooled
            + grad_content @ self.content[:-1].T
            + grad_gate @ self.gate[:-1].T
        )
        return Network(
            _layer_gradient(bags.features, grad_embedded * (1 - embedded**2)),
            _layer_gradient(embedded, grad_content),
            _layer_gradient(embedded, grad_gate),
            _layer_gradient(content * gate, grad_relevance),
            _layer_gradient(pooled, grad_score),
        )


def train(bags: Bags, labels: np.ndarray, steps: int, seed: int = 0) -> Network:
    """Fit a network to bags labelled 0 or 1, using Adam on random mini-batches with learning rate decay."""
    rng = np.random.default_rng(seed)
    network = Network.untrained(bags.features.shape[1], rng)
    first_moments, second_moments = (
        [np.zeros_like(layer) for layer in network] for _ in range(2)
    )
    offsets = sizes_to_offsets(bags.sizes)
    feature_means = bags.features.mean(axis=0)
    for step in range(1, steps + 1):
        batch_indices = rng.integers(0, len(labels), _BATCH_SIZE)
        sizes = bags.sizes[batch_indices]
        batch = Bags(
            bags.features[concat_ranges(offsets[batch_indices], sizes)] - feature_means,
            sizes,
        )
        gradients = network.gradient(batch, labels[batch_indices].astype(np.float32))
        learning_rate = (
            _LEARNING_RATE
            * (1 - step / (steps + 1))
            * (1 - 0.999**step) ** 0.5
            / (1 - 0.9**step)
        )
        for layer, gradient, first_moment, second_moment in zip(
            network, gradients, first_moments, second_moments
        ):
            gradient += _WEIGHT_DECAY * layer
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            layer -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
    # Training used mean-centred features. Fold the centring into the encoder bias so inference can use raw ones.
    network.encoder[-1] -= feature_means @ network.encoder[:-1]
    return network


def _apply_linear_layer(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return inputs @ layer[:-1] + layer[-1]


def _layer_gradient(inputs: np.ndarray, grad_outputs: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [inputs.T @ grad_outputs, grad_outputs.sum(axis=0, keepdims=True)]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
