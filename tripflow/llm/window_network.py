"""A small neural network that predicts a token from its left and right context.

The context token embeddings feed a single tanh layer. The output is a class-factored softmax: one
softmax over token classes and one within the target's class. This is exactly normalized and needs
only ``classes + class_size`` outputs rather than their product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tripflow.llm.words import lengths_to_offsets


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions.

    The context window has ``reach`` tokens on each side. Token ``t`` is in class ``t % classes``.
    """

    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    classes: int = 64
    class_size: int = 128

    @property
    def tokens(self) -> int:
        """The vocabulary size, also used as the padding id at text boundaries."""
        return self.classes * self.class_size

    @property
    def layers(self) -> dict[str, tuple[int, ...]]:
        return {
            "embeddings": (self.tokens + 1, self.embedding),
            "hidden": (self.hidden, 2 * self.reach * self.embedding),
            "hidden_bias": (self.hidden,),
            "classes": (self.classes, self.hidden),
            "class_bias": (self.classes, 1),
            "members": (self.classes, self.class_size, self.hidden),
            "member_bias": (self.classes, self.class_size, 1),
        }

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        """Split a flat parameter vector into one view per layer."""
        bounds = pairwise(
            lengths_to_offsets([math.prod(shape) for shape in self.layers.values()])
        )
        return {
            name: vector[start:end].reshape(shape)
            for (name, shape), (start, end) in zip(self.layers.items(), bounds)
        }


def _softmax(
    weights, bias, states, targets
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the target log-probability, unnormalized probabilities and their sum, per column."""
    scores = weights @ states.T
    scores += bias
    scores -= scores.max(axis=0)
    target_logits = scores[targets, np.arange(len(targets))]
    totals = np.exp(scores, out=scores).sum(axis=0)
    return target_logits - np.log(totals), scores, totals


@dataclass(frozen=True)
class WindowNetwork:
    shape: NetworkShape
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, shape: NetworkShape, token_counts: np.ndarray, seed: int
    ) -> "WindowNetwork":
        """Initialize a network that predicts the smoothed unigram distribution for any context."""
        parameters = np.zeros(sum(map(math.prod, shape.layers.values())), np.float32)
        layers = shape.split(parameters)
        rng = np.random.default_rng(seed)
        for name, std in (
            ("embeddings", 0.5),
            ("hidden", shape.layers["hidden"][1] ** -0.5),
        ):
            layers[name][:] = rng.normal(0, std, shape.layers[name])
        smoothed = (token_counts + 0.5).reshape(shape.class_size, shape.classes).T
        layers["member_bias"][..., 0] = np.log(
            smoothed / smoothed.sum(axis=1, keepdims=True)
        )
        layers["class_bias"][:, 0] = np.log(smoothed.sum(axis=1) / smoothed.sum())
        return cls(shape, parameters)

    def _encode(
        self, layers: dict, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        inputs = layers["embeddings"].take(contexts, axis=0).reshape(len(contexts), -1)
        return inputs, np.tanh(inputs @ layers["hidden"].T + layers["hidden_bias"])

    def _outputs(self, tokens: np.ndarray) -> Iterator[tuple]:
        """Yield (weight key, bias key, index into both, rows, targets) for each softmax in use."""
        members, classes = np.divmod(tokens, self.shape.classes)
        yield "classes", "class_bias", ..., slice(None), classes
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        for class_id, (start, end) in enumerate(
            pairwise(lengths_to_offsets(np.bincount(classes)))
        ):
            if start < end:
                yield "members", "member_bias", class_id, order[start:end], members[
                    order[start:end]
                ]

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log of each token's probability, given its row of ``contexts``."""
        layers = self.shape.split(self.parameters)
        states = self._encode(layers, contexts)[1]
        log_probs = np.zeros(len(tokens))
        for weight_key, bias_key, idx, rows, targets in self._outputs(tokens):
            log_probs[rows] += _softmax(
                layers[weight_key][idx], layers[bias_key][idx], states[rows], targets
            )[0]
        return log_probs

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Compute the gradient of the summed negative log-likelihood."""
        gradient = np.zeros_like(self.parameters)
        layers = self.shape.split(self.parameters)
        grads = self.shape.split(gradient)
        inputs, states = self._encode(layers, contexts)
        grad_states = np.zeros_like(states)
        for weight_key, bias_key, idx, rows, targets in self._outputs(tokens):
            row_states = states[rows]
            _, grad_logits, totals = _softmax(
                layers[weight_key][idx], layers[bias_key][idx], row_states, targets
            )
            grad_logits /= totals
            grad_logits[targets, np.arange(len(targets))] -= 1
            grads[weight_key][idx] = grad_logits @ row_states
            grads[bias_key][idx] = grad_logits.sum(axis=1, keepdims=True)
            grad_states[rows] += grad_logits.T @ layers[weight_key][idx]

        grad_preact = grad_states * (1 - states**2)
        grads["hidden"][:], grads["hidden_bias"][:] = (
            grad_preact.T @ inputs,
            grad_preact.sum(axis=0),
        )
        flat_indices = contexts[..., None] * self.shape.embedding + np.arange(
            self.shape.embedding
        )
        np.add.at(
            grads["embeddings"].ravel(),
            flat_indices.ravel(),
            (grad_preact @ layers["hidden"]).ravel(),
        )
        return gradient
