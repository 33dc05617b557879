"""A convolutional text classifier in numpy.

The architecture follows Kim, "Convolutional neural networks for sentence classification"
(EMNLP 2014), with hash embeddings as in Svenstrup et al. (NeurIPS 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from starvault.llm.words import HashedWords, splitmix64

BUCKET_BITS = 19
DIMENSIONS = 8
STEM_LENGTHS = (4, 6)
WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
# k-max pooling keeps each filter's top two activations to distinguish isolated from repeated matches.
PEAKS = 2

_SPAN = max(WIDTHS)
_PADDING = 0
_BLOCK_WORDS = 1 << 14
_BATCH_TEXTS = 32
_PRIOR_TEXTS = 20
# Restricts each filter to its own width within the widest window.
_FILTER_MASK = (
    np.arange(_SPAN * DIMENSIONS)
    < np.repeat(WIDTHS, FILTERS_PER_WIDTH)[:, None] * DIMENSIONS
)


def encode(words: HashedWords) -> list[np.ndarray]:
    """Return the embedding indices of each text's words, followed by padding.

    A word vector sums two whole-word embeddings, so a single hash collision cannot conflate two
    words, and one embedding per stem, which generalises to inflections not seen in training.
    """
    word_hashes = words.hashes
    stem_hashes = [
        splitmix64(words.prefix_hashes(length) + np.uint64(length))
        for length in STEM_LENGTHS
    ]
    indices = np.stack(
        [
            hashes >> (64 - BUCKET_BITS)
            for hashes in (word_hashes, word_hashes << BUCKET_BITS, *stem_hashes)
        ]
    )
    indices = np.maximum(indices.astype(np.int32), _PADDING + 1)
    padding = np.full((len(indices), _SPAN + PEAKS - 1), _PADDING, np.int32)
    return [
        np.hstack([text, padding])
        for text in np.hsplit(indices, words.offsets[1:])[:-1]
    ]


@dataclass
class TextCnn:
    """A text CNN with embeddings, filters of several widths, global k-max pooling and a logistic output."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def logits(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log-odds of the positive class for each encoded text."""
        pooled = np.array([self._pool(text)[0] for text in texts], np.float64)
        return self._head(pooled.reshape(-1, *self.output.shape))[1]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_bias, 0)
        return hidden, (hidden * self.output).sum(axis=(1, 2)) + self.output_bias

    def _pool(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top activations and their start positions, processing long texts in blocks."""
        filter_indices = np.arange(len(self.filters))
        top_values, positions = [], []
        for start in range(0, text.shape[1] - _SPAN + 1, _BLOCK_WORDS):
            vectors = self.embeddings.take(
                text[:, start : start + _BLOCK_WORDS + _SPAN - 1], 0
            ).sum(axis=0)
            num_windows = len(vectors) - _SPAN + 1
            activations = (
                self.filters
                @ np.hstack([vectors[i : i + num_windows] for i in range(_SPAN)]).T
            )
            for _ in range(PEAKS):
                max_indices = activations.argmax(axis=1)
                top_values.append(activations[filter_indices, max_indices])
                positions.append(start + max_indices)
                activations[filter_indices, max_indices] = -np.inf
        top_values = np.array(top_values)
        positions = np.array(positions)
        top_indices = np.argsort(-top_values, axis=0)[:PEAKS], filter_indices
        return top_values[top_indices], positions[top_indices]

    def gradients(self, texts: Sequence[np.ndarray], labels: np.ndarray):
        """Compute gradients of the summed log loss for the dense parameters and the embedding rows in use.

        Only windows selected by pooling receive gradients, so the cost of the backward pass is
        independent of text length.
        """
        pooled, positions = zip(*map(self._pool, texts))
        indices = np.array(
            [
                text[:, pos[..., None] + np.arange(_SPAN)]
                for text, pos in zip(texts, positions)
            ]
        )
        windows = (
            self.embeddings.take(indices, 0)
            .sum(axis=1)
            .reshape(len(texts), PEAKS, *self.filters.shape)
        )
        hidden, logits = self._head(np.array(pooled))
        errors = sigmoid(logits) - labels
        pooled_grads = errors[:, None, None] * self.output * (hidden > 0)
        dense_grads = {
            "filters": np.einsum("tpf,tpfi->fi", pooled_grads, windows) * _FILTER_MASK,
            "filter_bias": pooled_grads.sum(axis=(0, 1)),
            "output": np.einsum("t,tpf->pf", errors, hidden),
            "output_bias": errors.sum(keepdims=True),
        }
        word_grads = (pooled_grads[..., None] * self.filters).reshape(
            len(texts), 1, PEAKS, -1, _SPAN, DIMENSIONS
        )
        return (
            dense_grads,
            indices,
            np.broadcast_to(word_grads, (*indices.shape, DIMENSIONS)),
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def train_cnn(
    texts: Sequence[np.ndarray],
    labels: Sequence[int],
    steps: int = 400,
    rate: float = 0.005,
    embedding_rate: float = 0.01,
    word_dropout: float = 0.2,
    seed: int = 0,
) -> TextCnn:
    """Train a network on encoded texts and their 0/1 labels. Training is deterministic.

    The filters and output layer are optimised with Adam, and the embeddings with plain SGD.
    Word dropout keeps predictions from relying on a single word. With no training examples,
    the network classifies every text as negative.
    """
    rng = np.random.default_rng(seed)
    labels = np.asarray(labels, np.float32)
    network = _initialise_network(texts, labels, rng)
    moments: dict[str, tuple] = {}
    for step in range(1, steps + 1 if len(texts) else 0):
        batch = rng.choice(len(texts), min(_BATCH_TEXTS, len(texts)), replace=False)
        masked_texts = [
            texts[i] * (rng.random(texts[i].shape[1]) >= word_dropout) for i in batch
        ]
        dense_grads, indices, embedding_grads = network.gradients(
            masked_texts, labels[batch]
        )
        lr_scale = min(1.0, 2 * (1 - step / (steps + 1)))
        for name, grad in dense_grads.items():
            mean, mean_sq = moments.get(name, (0.0, 0.0))
            moments[name] = mean, mean_sq = (
                0.9 * mean + 0.1 * grad,
                0.99 * mean_sq + 0.01 * grad**2,
            )
            direction = (
                mean / (1 - 0.9**step) / (np.sqrt(mean_sq / (1 - 0.99**step)) + 1e-6)
            )
            getattr(network, name)[...] -= rate * lr_scale * direction
        # Scattering into a flat array is several times faster than into rows.
        flat_indices = (indices[..., None] * DIMENSIONS + np.arange(DIMENSIONS)).ravel()
        updates = (
            (embedding_rate * lr_scale * embedding_grads).astype(np.float32).ravel()
        )
        np.subtract.at(network.embeddings.ravel(), flat_indices, updates)
        network.embeddings[_PADDING] = 0
    return network


def _initialise_network(
    texts: Sequence[np.ndarray], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialise a network with each row's positive-class log-count ratio in the first embedding dimension.

    Max pooling propagates gradients only to the selected windows, so with random initialisation a
    discriminative word in a long text would rarely be updated (Li et al., "Initializing
    convolutional filters with semantic features for text classification", EMNLP 2017).
    """
    counts = np.zeros((2, 1 << BUCKET_BITS), np.float32)
    for text, label in zip(texts, labels):
        counts[int(label), text.ravel()] += 1
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_counts = np.log1p(counts / (_PRIOR_TEXTS * totals / totals.sum()))
    embeddings = np.zeros((counts.shape[1], DIMENSIONS), np.float32)
    embeddings[:, 0] = log_counts[1] - log_counts[0]
    embeddings[_PADDING] = 0
    filters = rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
    filters[:, 0] += 0.3
    dense_params = (
        filters,
        np.zeros(len(filters)),
        np.full((PEAKS, len(filters)), 0.05),
        np.array([-4.0]),
    )
    return TextCnn(embeddings, *(param.astype(np.float32) for param in dense_params))
