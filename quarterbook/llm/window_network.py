"""A small NumPy network that predicts a masked token from its surrounding context window.

The embeddings of the ``reach`` tokens on each side feed a single ReLU hidden layer. The output is a hierarchical
softmax (Morin and Bengio, 2005) over a Huffman tree: a token's probability is the product of the few binary decisions
on its path. This gives an exactly normalised distribution without summing over the vocabulary.
"""

import heapq

import numpy as np

from quarterbook.llm.ragged import Ragged, lengths_to_bounds

_TRAIN_BATCH_SIZE = 1024
_SCORE_BATCH_SIZE = 1024


class WindowNetwork:
    """Masked token model with a fixed context window.

    ``counts`` holds positive token frequencies, indexed by token id. The untrained model predicts this unigram
    distribution. ``weights`` holds all parameters in one flat vector so separately trained replicas can be averaged.
    """

    def __init__(
        self, counts: np.ndarray, reach: int = 3, embedding: int = 16, hidden: int = 24
    ):
        self.reach, self.boundary = reach, len(counts)
        self._turns, log_odds = _build_huffman_tree(counts)
        self._shapes = [
            (len(counts) + 1, embedding),
            (2 * reach * embedding, hidden),
            (len(log_odds), hidden),
        ]
        self.weights = np.zeros(
            sum(rows * columns for rows, columns in self._shapes), np.float32
        )
        embeddings, hidden_weights, node_weights = self._layers()
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, (2 / len(hidden_weights)) ** 0.5, hidden_weights.shape
        )
        node_weights[:, 0] = log_odds

    def log_probabilities(self, texts: Ragged) -> np.ndarray:
        """Return the log-probability of each token in ``texts`` given its context."""
        padded, positions = self._fenced(texts)
        layers = self._layers()
        scores = np.zeros(len(positions), np.float32)
        for start in range(0, len(positions), _SCORE_BATCH_SIZE):
            batch = slice(start, start + _SCORE_BATCH_SIZE)
            scores[batch] = _ForwardPass(
                layers, self._turns, *self._masked(padded, positions[batch])
            ).log_probabilities()
        return scores

    def train(
        self, texts: Ragged, target_indices: np.ndarray, optimizer: "Adagrad"
    ) -> None:
        """Train on the tokens at ``target_indices`` in the flattened texts, in the given order."""
        padded, positions = self._fenced(texts)
        layers = self._layers()
        for start in range(0, len(target_indices), _TRAIN_BATCH_SIZE):
            batch = self._masked(
                padded, positions[target_indices[start : start + _TRAIN_BATCH_SIZE]]
            )
            optimizer.step(
                layers, _ForwardPass(layers, self._turns, *batch).gradients()
            )

    def _layers(self) -> list[np.ndarray]:
        flat_layers = Ragged(
            self.weights,
            lengths_to_bounds([rows * columns for rows, columns in self._shapes]),
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, self._shapes)]

    def _fenced(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text so no window spans two texts. Return the padded array and the original tokens' positions."""
        padded = np.insert(
            texts.values, np.repeat(texts.bounds, self.reach), self.boundary
        )
        return padded, np.flatnonzero(padded != self.boundary)

    def _masked(
        self, padded: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        context_offsets = np.array([*range(-self.reach, 0), *range(1, self.reach + 1)])
        return padded[positions[:, None] + context_offsets], padded[positions]


class _ForwardPass:
    """Forward pass over a batch of context windows, with activations cached for scoring and backpropagation."""

    def __init__(
        self,
        layers: list[np.ndarray],
        paths: Ragged,
        contexts: np.ndarray,
        targets: np.ndarray,
    ):
        embeddings, self._mixing, node_weights = layers
        self._contexts = contexts
        self._paths = paths.take(targets)
        self._inputs = embeddings.take(contexts, axis=0).reshape(len(contexts), -1)
        self._hidden = np.maximum(self._inputs @ self._mixing, 0)
        # The first hidden unit is constant, so each tree node's first weight acts as its bias.
        self._hidden[:, 0] = 1
        self._forks, self._signs = (
            self._paths.values >> 1,
            2 * (self._paths.values & 1).astype(np.float32) - 1,
        )
        self._fork_weights = node_weights.take(self._forks, axis=0)
        self._seen = np.repeat(self._hidden, self._paths.lengths, axis=0)
        self._margins = self._signs * np.einsum(
            "ij,ij->i", self._fork_weights, self._seen
        )

    def log_probabilities(self) -> np.ndarray:
        branch_log_probs = np.minimum(self._margins, 0) - np.log(
            1 + np.exp(-np.abs(self._margins))
        )
        return Ragged(branch_log_probs, self._paths.bounds).sums(np.float32)

    def gradients(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's sparse gradient of the total log-probability, as row indices and values."""
        grad_logits = (self._signs * (1 - np.tanh(self._margins / 2)) / 2)[:, None]
        grad_hidden = np.add.reduceat(
            grad_logits * self._fork_weights, self._paths.bounds[:-1]
        ) * (self._hidden > 0)
        grad_hidden[:, 0] = 0
        grad_inputs = (grad_hidden @ self._mixing.T).reshape(self._contexts.size, -1)
        return [
            _sum_by_row(self._contexts.ravel(), grad_inputs),
            (np.arange(len(self._mixing)), self._inputs.T @ grad_hidden),
            _sum_by_row(self._forks, grad_logits * self._seen),
        ]


class Adagrad:
    """Gradient ascent with an adaptive learning rate per row of each layer, so rare tokens are learned quickly."""

    def __init__(self, learning_rate: float):
        self._rate, self._squares = learning_rate, None

    def step(
        self, layers: list[np.ndarray], gradients: list[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self._squares = self._squares or [
            np.full(len(layer), 0.1, np.float32) for layer in layers
        ]
        for layer, sum_squares, (rows, gradient) in zip(
            layers, self._squares, gradients
        ):
            sum_squares[rows] += (
                np.einsum("ij,ij->i", gradient, gradient) / gradient.shape[1]
            )
            layer[rows] += gradient * (self._rate / np.sqrt(sum_squares[rows]))[:, None]


def _sum_by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(rows)
    group_starts = np.flatnonzero(np.diff(rows[order], prepend=-1))
    return rows[order[group_starts]], np.add.reduceat(
        values.take(order, axis=0), group_starts
    )


def _build_huffman_tree(counts: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """Return each token's path, with edges encoded as ``2 * node + branch``, and each node's log-odds of branch 1."""
    heap = [(count, token, [token]) for token, count in enumerate(counts.tolist())]
    heapq.heapify(heap)
    paths, log_odds = [[] for _ in heap], []
    while len(heap) > 1:
        (left_count, tiebreaker, left), (right_count, _, right) = heapq.heappop(
            heap
        ), heapq.heappop(heap)
        for branch, tokens in enumerate([left, right]):
            for token in tokens:
                paths[token].append(2 * len(log_odds) + branch)
        log_odds.append(np.log(right_count / left_count))
        heapq.heappush(heap, (left_count + right_count, tiebreaker, left + right))
    edges = np.array([edge for path in paths for edge in path], np.int32)
    return Ragged(edges, lengths_to_bounds([len(path) for path in paths])), np.array(
        log_odds
    )
