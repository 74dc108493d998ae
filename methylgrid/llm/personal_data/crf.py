"""A skip-chain conditional random field (Sutton and McCallum 2004).

Adjacent nodes share a transition potential, and distant mentions of a word share a potential that
rewards equal labels. These skip edges create cycles, so marginals are computed with loopy belief
propagation during both training and inference.

A word gets skip edges only if the linear chain alone labels one of its mentions as an entity with
high confidence, and all of them connect to that anchor mention. As a result there are fewer edges
than nodes, evidence propagates to any number of mentions at once, and weak evidence from hundreds
of non-entity mentions never accumulates into a false positive.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from methylgrid.llm.arrays import find_run_offsets

# Each iteration propagates evidence across one edge of each type.
N_ITERATIONS = 5
_ANCHOR_CONFIDENCE = 0.8
_MIN_DOC_FREQUENCY = 3
_LEARNING_RATE = 0.8
_L1_PENALTY = 1.6
_NO_EDGES = np.zeros((2, 0), np.int64)

# The endpoints of all edges of one type, and the log potential of each label pair.
Edges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Graph:
    """The CRF graph. Each node has a column of hashed ``features``, a text index and a word hash.

    ``chain`` has one column per pair of adjacent nodes.
    """

    features: np.ndarray
    text_nos: np.ndarray
    words: np.ndarray
    chain: np.ndarray


@dataclass(frozen=True)
class SkipChainCrf:
    """CRF parameters, stored as log potentials per label. Label 0 means no entity.

    ``weights`` has one column per entry in the sorted ``features``, plus a final zero column for
    unknown features.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    agreement: np.ndarray

    def marginals(self, graph: Graph) -> np.ndarray:
        """Return the marginal probability of each label (row) at each node (column)."""
        unary = _unary_potentials(
            self.weights, _lookup_feature_indices(self.features, graph.features)
        )
        chain_edges = graph.chain, self.transitions
        skip_edges = _build_skip_edges(
            graph, BeliefPropagation(unary, [chain_edges]).of_nodes()
        )
        return BeliefPropagation(
            unary, [chain_edges, (skip_edges, np.diag(self.agreement))]
        ).of_nodes()

    @classmethod
    def fit(cls, graph: Graph, labels: np.ndarray, n_labels: int) -> SkipChainCrf:
        """Maximise the likelihood of ``labels``, fitting the chain first and then the skip edges."""
        features = _select_common_features(graph)
        feature_indices = _lookup_feature_indices(features, graph.features)
        one_hot = np.eye(n_labels)[:, labels]
        weights = np.zeros((n_labels, len(features) + 1))
        transitions = np.zeros((n_labels, n_labels))
        agreement = np.zeros(n_labels)

        def infer(skip_edges: np.ndarray) -> BeliefPropagation:
            edges = [(graph.chain, transitions), (skip_edges, np.diag(agreement))]
            return BeliefPropagation(_unary_potentials(weights, feature_indices), edges)

        def count_label_pairs(endpoints: np.ndarray) -> np.ndarray:
            return one_hot[:, endpoints[0]] @ one_hot[:, endpoints[1]].T

        def compute_chain_gradients() -> list[np.ndarray]:
            beliefs = infer(_NO_EDGES)
            residuals = np.tile(one_hot - beliefs.of_nodes(), len(feature_indices))
            weight_grad = np.stack(
                [
                    np.bincount(feature_indices.ravel(), r, len(weights.T))
                    for r in residuals
                ]
            )
            weight_grad[:, -1] = 0
            return [weight_grad, count_label_pairs(graph.chain) - beliefs.of_edges()[0]]

        _optimise_with_adam([weights, transitions], compute_chain_gradients, steps=100)
        skip_edges = _build_skip_edges(graph, infer(_NO_EDGES).of_nodes())
        _optimise_with_adam(
            [agreement],
            lambda: [
                np.diag(count_label_pairs(skip_edges) - infer(skip_edges).of_edges()[1])
            ],
            50,
        )
        return cls(features, weights, transitions, agreement)


class BeliefPropagation:
    """Sum-product message passing. A fixed iteration count keeps results independent of batching."""

    def __init__(
        self, unary: np.ndarray, edges: Sequence[Edges], sweeps: int = N_ITERATIONS
    ) -> None:
        self._scores = unary.astype(np.float32)
        # Per edge type: the endpoints, the potential, and the incoming log messages at each endpoint.
        self._edges = [
            (
                endpoints,
                np.exp(log_potential, dtype="f4"),
                np.zeros((2, len(unary), len(endpoints.T)), np.float32),
            )
            for endpoints, log_potential in edges
        ]
        for _ in range(sweeps):
            for endpoints, potential, incoming in self._edges:
                for source, target, factor in ((0, 1, potential.T), (1, 0, potential)):
                    message = np.log(
                        factor @ self._without(endpoints[source], incoming[source])
                    )
                    for scores, delta in zip(
                        self._scores, message - incoming[target], strict=True
                    ):
                        np.add.at(scores, endpoints[target], delta)
                    incoming[target] = message

    def of_nodes(self) -> np.ndarray:
        """Return the marginal probability of each label at each node."""
        return _softmax(self._scores)

    def of_edges(self) -> list[np.ndarray]:
        """Return the expected count of each label pair, per edge type."""
        expected_counts = []
        for endpoints, potential, incoming in self._edges:
            left = self._without(endpoints[0], incoming[0])
            right = self._without(endpoints[1], incoming[1])
            normalisers = (left * (potential @ right)).sum(axis=0)
            expected_counts.append(potential * ((left / normalisers) @ right.T))
        return expected_counts

    def _without(self, nodes: np.ndarray, messages: np.ndarray) -> np.ndarray:
        return _softmax(self._scores.take(nodes, axis=1) - messages)


def _build_skip_edges(graph: Graph, marginals: np.ndarray) -> np.ndarray:
    """Link each word's most confident mention in a text to the others, if it meets the threshold."""
    confidence = marginals[1:].max(axis=0)
    nodes = np.flatnonzero(
        np.isin(graph.words, graph.words[confidence >= _ANCHOR_CONFIDENCE])
    )
    nodes = nodes[
        np.lexsort([-confidence[nodes], graph.words[nodes], graph.text_nos[nodes]])
    ]
    group_offsets = find_run_offsets(graph.words[nodes], graph.text_nos[nodes])
    anchors = np.repeat(nodes[group_offsets[:-1]], np.diff(group_offsets))
    edge_mask = (anchors != nodes) & (confidence[anchors] >= _ANCHOR_CONFIDENCE)
    return np.stack([anchors[edge_mask], nodes[edge_mask]])


def _optimise_with_adam(
    parameters: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
) -> None:
    """Update ``parameters`` in place with Adam, using an L1 penalty to zero out spurious weights."""
    moments = [
        (np.zeros(param.shape), np.full(param.shape, 1e-8)) for param in parameters
    ]
    for learning_rate in np.linspace(_LEARNING_RATE, 0, steps, endpoint=False):
        for param, (mean, mean_square), gradient in zip(
            parameters, moments, gradient_fn(), strict=True
        ):
            mean += 0.3 * (gradient - mean)
            mean_square += 0.2 * (gradient**2 - mean_square)
            step_size = learning_rate / np.sqrt(mean_square)
            param += step_size * mean
            param -= np.clip(param, -step_size * _L1_PENALTY, step_size * _L1_PENALTY)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=0))
    return exp_scores / exp_scores.sum(axis=0)


def _unary_potentials(weights: np.ndarray, feature_indices: np.ndarray) -> np.ndarray:
    weights = weights.astype(np.float32)
    return sum(weights.take(row, axis=1) for row in feature_indices)


def _lookup_feature_indices(
    known_features: np.ndarray, features: np.ndarray
) -> np.ndarray:
    """Return each feature's index in ``known_features``, or ``len(known_features)`` if missing."""
    indices = np.searchsorted(known_features, features)
    return np.where(
        np.append(known_features, np.uint64(0))[indices] == features,
        indices,
        len(known_features),
    )


def _select_common_features(graph: Graph) -> np.ndarray:
    """Return the features that meet the minimum document frequency. Rarer ones would overfit."""
    unique_features, codes = np.unique(graph.features, return_inverse=True)
    n_texts = graph.text_nos.max(initial=0) + 1
    occurrences = np.unique(codes * n_texts + graph.text_nos) // n_texts
    return unique_features[
        np.bincount(occurrences, minlength=len(unique_features)) >= _MIN_DOC_FREQUENCY
    ]
