"""Inference and training for a skip-chain conditional random field (Sutton and McCallum, 2004).

In addition to the linear-chain edges between adjacent tokens, skip edges connect similar distant tokens.
This introduces cycles, so marginals are approximated with loopy belief propagation.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import count, islice

import numpy as np

TOLERANCE = 1e-3

_TRAINING_SWEEPS = 4
_CLAMP_LOG_POTENTIAL = 30.0
# Log-potential margin for a label that a token inherits from a more informative mention.
_SHARED_LABEL_LOG_POTENTIAL = 12.0
# Message updates are damped with a step size that decays each sweep, so that oscillating cycles also converge.
_DAMPING, _COOLING = 0.25, 0.98


@dataclass(frozen=True)
class TokenGraph:
    """The token graph for a batch of documents.

    ``features`` has one row of feature indices per template. ``edges`` holds the chain edges and the skip edges,
    each as two rows of token indices that are unique within a row. ``given`` is each token's observed label,
    or -1 if unknown. ``shared`` is the label inherited from a more informative mention, or 0 if there is none.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, np.ndarray]
    given: np.ndarray
    shared: np.ndarray | None = None


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF log-potentials: a feature-by-label weight matrix and a label-by-label matrix per edge type."""

    weights: np.ndarray = field(repr=False)
    couplings: np.ndarray

    def marginals(self, graph: TokenGraph) -> tuple[np.ndarray, np.ndarray]:
        """Return two label-by-token probability matrices: from the full graph, and from unary potentials only."""
        evidence = self._evidence(graph)
        return _softmax(self._propagate(graph, evidence)[0]), _softmax(evidence)

    def _evidence(self, graph: TokenGraph) -> np.ndarray:
        evidence = np.ascontiguousarray(
            sum(self.weights.take(row, axis=0) for row in graph.features).T
        )
        if graph.shared is not None:
            shared_idx = np.flatnonzero(graph.shared)
            evidence[graph.shared[shared_idx], shared_idx] = (
                evidence[:, shared_idx].max(axis=0) + _SHARED_LABEL_LOG_POTENTIAL
            )
        observed_idx = np.flatnonzero(graph.given >= 0)
        evidence[:, observed_idx] = -_CLAMP_LOG_POTENTIAL
        evidence[graph.given[observed_idx], observed_idx] = _CLAMP_LOG_POTENTIAL
        return evidence

    def _propagate(
        self, graph: TokenGraph, evidence: np.ndarray, max_sweeps: int | None = None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the log-beliefs and the forward and backward log-messages for the chain and skip edges.

        A token resends messages only if its belief has changed since it last sent them. Sweeps run until
        convergence, or up to ``max_sweeps`` if set. Plain prose converges immediately, so later sweeps update few
        tokens, and each document's result is independent of the other documents in the graph.
        """
        beliefs, directed_edges = evidence.copy(), []
        for (src, dst), potential in zip(graph.edges, np.exp(self.couplings)):
            directed_edges += [(src, dst, potential.T), (dst, src, potential)]
        messages = [
            np.zeros((len(beliefs), len(senders)), np.float32)
            for senders, _, _ in directed_edges
        ]
        last_sent_probs = _softmax(beliefs)
        is_active = np.ones(beliefs.shape[1], bool)
        for sweep in islice(count(), max_sweeps):
            updated = np.zeros_like(is_active)
            for direction, (senders, receivers, potential) in enumerate(directed_edges):
                active_edges = np.flatnonzero(is_active[senders])
                cavity = _softmax(
                    beliefs.take(senders[active_edges], axis=1)
                    - messages[direction ^ 1].take(active_edges, axis=1)
                )
                delta = np.log(np.einsum("ab,be->ae", potential, cavity)) - messages[
                    direction
                ].take(active_edges, axis=1)
                delta *= (1 - _DAMPING) * _COOLING ** (sweep - 3) if sweep > 2 else 1
                for label, label_delta in enumerate(delta):
                    messages[direction][label][active_edges] += label_delta
                    beliefs[label][receivers[active_edges]] += label_delta
                updated[receivers[active_edges]] = True
            updated = np.flatnonzero(updated)
            probs = _softmax(beliefs.take(updated, axis=1))
            has_changed = (
                np.abs(probs - last_sent_probs.take(updated, axis=1)).max(axis=0)
                > TOLERANCE
            )
            if not has_changed.any():
                break
            is_active = np.zeros_like(is_active)
            (
                is_active[updated[has_changed]],
                last_sent_probs[:, updated[has_changed]],
            ) = (True, probs[:, has_changed])
        return beliefs, messages

    def gradients(
        self, graph: TokenGraph, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return negative log-likelihood gradients (expected minus observed counts) for weights and couplings."""
        beliefs, messages = self._propagate(
            graph, self._evidence(graph), _TRAINING_SWEEPS
        )
        residuals = _softmax(beliefs)
        residuals[labels, np.arange(len(labels))] -= 1
        tiled_residuals = np.tile(residuals, len(graph.features))
        weight_grads = np.column_stack(
            [
                np.bincount(graph.features.ravel(), row, len(self.weights))
                for row in tiled_residuals
            ]
        )
        coupling_grads = np.zeros_like(self.couplings)
        for edge_type, ((src, dst), potential) in enumerate(
            zip(graph.edges, np.exp(self.couplings))
        ):
            src_cavity = _softmax(beliefs[:, src] - messages[2 * edge_type + 1])
            dst_cavity = _softmax(beliefs[:, dst] - messages[2 * edge_type])
            normalizers = np.einsum("ae,ab,be->e", src_cavity, potential, dst_cavity)
            coupling_grads[edge_type] = potential * np.einsum(
                "ae,be->ab", src_cavity / normalizers, dst_cavity
            )
            np.subtract.at(coupling_grads[edge_type], (labels[src], labels[dst]), 1)
        # Skip edges are undirected, so symmetrize their gradient.
        coupling_grads[1] = coupling_grads[1] + coupling_grads[1].T
        return weight_grads, coupling_grads


def train(
    batches: Sequence[tuple[TokenGraph, np.ndarray]],
    n_features: int,
    n_labels: int,
    epochs: int = 6,
    learning_rate: float = 0.7,
    weight_decay: float = 0.01,
) -> SkipChainCrf:
    """Fit a CRF to batches of labelled tokens, using AdaGrad with weight decay on the approximate likelihood."""
    model = SkipChainCrf(
        np.zeros((n_features, n_labels), np.float32),
        np.zeros((2, n_labels, n_labels), np.float32),
    )
    parameters = (model.weights, model.couplings)
    squared_grad_sums = [np.ones_like(param) for param in parameters]
    for _ in range(epochs):
        for graph, labels in batches:
            for param, squared_grad_sum, gradient in zip(
                parameters, squared_grad_sums, model.gradients(graph, labels)
            ):
                gradient = np.clip(gradient, -5, 5) + weight_decay * param
                squared_grad_sum += gradient**2
                param -= learning_rate * gradient / np.sqrt(squared_grad_sum)
    return model


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(np.maximum(logits - logits.max(axis=0), -40))
    return exp_logits / exp_logits.sum(axis=0)
