"""A skip-chain conditional random field with vectorised loopy belief propagation.

Tokens are nodes. *Chain* edges connect adjacent tokens, and *skip* edges connect similar distant
tokens; all edges of a type share one table of potentials (Sutton and McCallum,
"Collective segmentation and labeling of distant entities in information extraction", 2004).
The resulting graph has cycles, so message passing runs for a fixed number of iterations.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd

from marketflow.llm.adam import Adam

_INFERENCE_ITERATIONS = 5
_STEPS, _RATE = 70, 0.6
# Base L2 penalty, and an extra per-feature penalty that scales inversely with the feature's count.
_PENALTY, _RARITY_PENALTY = 0.01, 60.0


@dataclass(frozen=True)
class Graph:
    """A token graph. ``features`` holds hashes, with one row per template and one column per node.

    ``edges`` holds one array per edge type, with a row of source nodes and a row of target nodes.
    """

    features: np.ndarray
    edges: tuple[np.ndarray, ...]


@dataclass(frozen=True)
class SkipChainCrf:
    """A CRF with unary weights per label and known feature, and pairwise weights per edge type.

    The last unary column is shared by all out-of-vocabulary features.
    """

    known: np.ndarray
    unary: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls, graph: Graph, known_features: np.ndarray, labels: np.ndarray, n_labels: int
    ) -> "SkipChainCrf":
        """Maximise the L2-regularised likelihood, using beliefs to approximate the marginals."""
        unary = np.zeros((n_labels, len(known_features) + 1))
        model = cls(
            known_features, unary, np.zeros((len(graph.edges), n_labels, n_labels))
        )
        feature_ids = model._columns(graph)
        one_hot_labels = np.eye(n_labels)[:, labels]
        feature_counts = np.bincount(
            feature_ids.ravel(), minlength=len(known_features) + 1
        )
        penalty = _PENALTY + _RARITY_PENALTY / (feature_counts + 1)
        optimiser = Adam({"unary": model.unary, "pairwise": model.pairwise})
        for step in range(_STEPS):
            beliefs, cavity_beliefs = model._propagate(feature_ids, graph.edges)
            errors = np.tile(beliefs - one_hot_labels, len(feature_ids))
            unary_grad = (
                _scatter_add(feature_ids.ravel(), errors, len(known_features) + 1)
                + penalty * model.unary
            )
            unary_grad[:, -1] = 0
            pairwise_grad = model.pairwise.copy()
            for edge_type, ((a, b), (cavity_a, cavity_b)) in enumerate(
                zip(graph.edges, cavity_beliefs)
            ):
                potential = np.exp(model.pairwise[edge_type])
                normaliser = (cavity_a * (potential @ cavity_b)).sum(axis=0)
                expected_counts = potential * (cavity_a / normaliser @ cavity_b.T)
                pairwise_grad[edge_type] += (
                    expected_counts - one_hot_labels[:, a] @ one_hot_labels[:, b].T
                )
            learning_rate = _RATE * (1 - step / _STEPS)
            optimiser.step(
                {"unary": unary_grad, "pairwise": pairwise_grad}, learning_rate
            )
        return model

    def beliefs(self, graph: Graph) -> np.ndarray:
        """Return label probabilities, with one row per label and one column per node."""
        return self._propagate(self._columns(graph), graph.edges)[0]

    def _columns(self, graph: Graph) -> np.ndarray:
        feature_ids = pd.Index(self.known).get_indexer(graph.features.ravel())
        return np.where(feature_ids < 0, len(self.known), feature_ids).reshape(
            graph.features.shape
        )

    def _propagate(
        self, feature_ids: np.ndarray, edges: tuple[np.ndarray, ...]
    ) -> tuple[np.ndarray, list]:
        """Run belief propagation and return the node beliefs and per-edge cavity beliefs.

        Cavity beliefs are those of an edge's two endpoints, excluding that edge's own messages.
        """
        unary_scores = sum(self.unary.take(ids, axis=1) for ids in feature_ids)
        logits, messages = unary_scores, [(0.0, 0.0)] * len(edges)
        for _ in range(_INFERENCE_ITERATIONS):
            cavity_beliefs = [
                (
                    _softmax(logits.take(a, axis=1) - msg_to_a),
                    _softmax(logits.take(b, axis=1) - msg_to_b),
                )
                for (a, b), (msg_to_a, msg_to_b) in zip(edges, messages)
            ]
            messages = [
                (np.log(potential @ cavity_b), np.log(potential.T @ cavity_a))
                for potential, (cavity_a, cavity_b) in zip(
                    np.exp(self.pairwise), cavity_beliefs
                )
            ]
            incoming_messages = np.hstack(
                [message for pair in messages for message in pair]
            )
            logits = unary_scores + _scatter_add(
                np.concatenate(edges, axis=None),
                incoming_messages,
                unary_scores.shape[1],
            )
        return _softmax(logits), cavity_beliefs


def _scatter_add(indices: np.ndarray, values: np.ndarray, n_columns: int) -> np.ndarray:
    """Sum the columns of ``values`` into the output columns given by ``indices``."""
    return np.stack([np.bincount(indices, row, n_columns) for row in values])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
