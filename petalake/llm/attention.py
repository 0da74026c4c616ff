"""Gated attention for multiple instance learning (Ilse, Tomczak and Welling, 2018), with backpropagation.

An instance ``x`` is encoded as ``h = tanh(x E + e)``. Its attention weight is the softmax, within its bag, of
``w . (tanh(h V) * sigmoid(h U))``. A logistic output layer scores the weighted mean of the encodings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from petalake.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges, sigmoid

_WEIGHT_DECAY = 1e-4
_ADAM_DECAYS = 0.9, 0.999


class Parameters(NamedTuple):
    """Model parameters: ``E``, ``e``, ``V``, ``U`` and ``w``, followed by the output layer's weights and bias."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    """Forward pass activations. The first four fields are per instance and the last two are per bag."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    weights: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


def initial_parameters(
    features: int, hidden_dim: int, rng: np.random.Generator
) -> Parameters:
    """Initialize the hidden weights randomly and the output layer to zero, so every bag initially scores 0.5."""

    def init_layer(fan_in: int, *output_dims: int) -> np.ndarray:
        return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

    attn_dim = max(hidden_dim // 2, 1)
    attn = (
        init_layer(hidden_dim, attn_dim),
        init_layer(hidden_dim, attn_dim),
        init_layer(attn_dim),
    )
    return Parameters(
        init_layer(features, hidden_dim),
        np.zeros(hidden_dim),
        *attn,
        np.zeros(hidden_dim),
        np.zeros(1),
    )


def forward(
    params: Parameters, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Run a forward pass over ``instances``, grouped into bags by row ``offsets``. Bags must be non-empty."""
    bag_indices = parent_indices(offsets)
    bag_starts = offsets[:-1]
    encoded = np.tanh(instances @ params.encoder + params.encoder_bias)
    content = np.tanh(encoded @ params.content)
    gate = sigmoid(encoded @ params.gate)
    attn_logits = (content * gate) @ params.attention
    weights = np.exp(
        attn_logits - np.maximum.reduceat(attn_logits, bag_starts)[bag_indices]
    )
    weights /= np.add.reduceat(weights, bag_starts)[bag_indices]
    pooled = np.add.reduceat(weights[:, None] * encoded, bag_starts)
    scores = sigmoid(pooled @ params.output + params.output_bias)
    return Activations(encoded, content, gate, weights, pooled, scores)


def gradient(
    params: Parameters, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Parameters:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    encoded, content, gate, weights, pooled, scores = forward(
        params, instances, offsets
    )
    bag_indices = parent_indices(offsets)
    grad_logits = (scores - labels) / len(labels)
    grad_pooled = np.outer(grad_logits, params.output)[bag_indices]
    grad_attn_logits = weights * ((encoded - pooled[bag_indices]) * grad_pooled).sum(
        axis=1
    )
    grad_product = np.outer(grad_attn_logits, params.attention)
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = (
        weights[:, None] * grad_pooled
        + grad_content @ params.content.T
        + grad_gate @ params.gate.T
    )
    grad_preactivation = grad_encoded * (1 - encoded**2)
    return Parameters(
        encoder=instances.T @ grad_preactivation,
        encoder_bias=grad_preactivation.sum(axis=0),
        content=encoded.T @ grad_content,
        gate=encoded.T @ grad_gate,
        attention=grad_attn_logits @ (content * gate),
        output=grad_logits @ pooled,
        output_bias=grad_logits.sum(keepdims=True),
    )


def train(
    instances: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    hidden_dim: int,
    steps: int,
    batch_size: int = 48,
    learning_rate: float = 0.01,
) -> Parameters:
    """Train with Adam on random mini-batches of bags, using a fixed seed and linear learning rate decay to zero."""
    rng = np.random.default_rng(0)
    params = initial_parameters(instances.shape[1], hidden_dim, rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS
    bag_sizes = np.diff(offsets)
    for step in range(1, steps + 1 if len(labels) else 0):
        bag_indices = rng.integers(len(labels), size=batch_size)
        batch = instances[concat_ranges(offsets[bag_indices], bag_sizes[bag_indices])]
        grads = gradient(
            params, batch, sizes_to_offsets(bag_sizes[bag_indices]), labels[bag_indices]
        )
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * (1 - beta2**step) ** 0.5
            / (1 - beta1**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            grad += _WEIGHT_DECAY * param
            first_moment += (1 - beta1) * (grad - first_moment)
            second_moment += (1 - beta2) * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return params
