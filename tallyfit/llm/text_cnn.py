"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word embedding is the sum of four rows of a hashed embedding table: two for the word, and one
each for its prefix and suffix. The embeddings pass through convolutions of several kernel widths,
global max pooling and a logistic output layer to produce a probability.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tallyfit.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    iter_slices_by_size,
    sorted_distinct,
)
from tallyfit.llm.words import Words, mix64

EMBEDDING_TABLE_SIZE = 2**20
EMBEDDING_DIM = 8
KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
AFFIX_BYTES = 4

# The last embedding row is all zeros. It pads each text so that no filter spans two texts.
PADDING_INDEX = EMBEDDING_TABLE_SIZE
PADDING_LENGTH = max(KERNEL_WIDTHS) - 1

POSITIONS_PER_BATCH = 2**13
CHARACTERS_PER_BATCH = 2**18


def get_embedding_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding indices, with shape (4, n_words), and each text's word count."""
    words = Words(texts)
    hashes = words.hashes
    affixes = mix64(words.prefixes(AFFIX_BYTES), 2), mix64(
        words.suffixes(AFFIX_BYTES), 3
    )
    keys = hashes, hashes >> 32, *affixes
    return (
        np.stack([(key & (EMBEDDING_TABLE_SIZE - 1)).astype(np.int32) for key in keys]),
        words.counts,
    )


@dataclass
class TextCnn:
    """Text CNN weights. Every filter is zero-padded to the maximum kernel width."""

    table: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of label 1. Long texts are convolved in bounded chunks."""
        indices, starts = _pad_sequences(*get_embedding_indices(texts))
        pooled = np.zeros((len(texts), len(self.output)), np.float32)
        for low in range(0, starts[-1], POSITIONS_PER_BATCH):
            high = min(low + POSITIONS_PER_BATCH, starts[-1])
            _, features = self._convolve(indices[:, low : high + PADDING_LENGTH])
            batch = slice(
                np.searchsorted(starts, low, "right") - 1, np.searchsorted(starts, high)
            )
            batch_max = np.maximum.reduceat(
                features, np.maximum(starts[batch] - low, 0), axis=1
            )
            pooled[batch] = np.maximum(pooled[batch], batch_max.T + self.filter_bias)
        return self._classify(pooled)

    def gradients(
        self, texts: pa.Array, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Compute the gradients of the mean log loss.

        Returns the gradients for ``dense()``, the embedding indices to update, and their gradients.
        """
        indices, starts = _pad_sequences(*get_embedding_indices(texts))
        windows, features = self._convolve(indices)
        spans = zip(starts[:-1], starts[1:], strict=True)
        argmax = np.stack(
            [low + features[:, low:high].argmax(axis=1) for low, high in spans]
        )
        pooled = np.maximum(
            features[np.arange(len(features)), argmax] + self.filter_bias, 0
        )

        errors = ((self._classify(pooled) - labels) / len(labels)).astype(np.float32)
        feature_grads = errors[:, None] * self.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", feature_grads, windows[argmax]) * _filter_mask()
        )
        dense_grads = [
            filter_grads,
            feature_grads.sum(axis=0),
            errors @ pooled,
            errors.sum(keepdims=True),
        ]
        embedding_grads = (feature_grads[:, :, None] * self.filters).reshape(
            -1, EMBEDDING_DIM
        )
        grad_indices = indices[
            :, (argmax[:, :, None] + np.arange(PADDING_LENGTH + 1)).ravel()
        ]
        return (
            dense_grads,
            grad_indices.ravel(),
            np.tile(embedding_grads, (len(indices), 1)),
        )

    def dense(self) -> list[np.ndarray]:
        """Return all weights except the embedding table."""
        return [self.filters, self.filter_bias, self.output, self.output_bias]

    def _convolve(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input window at each position and the feature maps, before adding bias."""
        embeddings = sum(self.table.take(row_ids, axis=0) for row_ids in indices)
        n_positions = len(embeddings) - PADDING_LENGTH
        windows = np.hstack(
            [
                embeddings[shift : shift + n_positions]
                for shift in range(PADDING_LENGTH + 1)
            ]
        )
        features = self.filters @ windows.T
        features[:, indices[0, :n_positions] == PADDING_INDEX] = -np.inf
        return windows, features

    def _classify(self, pooled: np.ndarray) -> np.ndarray:
        logits = (pooled.astype(np.float64) * self.output).sum(
            axis=1
        ) + self.output_bias
        return np.exp(-np.logaddexp(0, -logits))


def train(
    texts: Sequence[str],
    labels: np.ndarray,
    steps: int = 800,
    batch_size: int = 32,
    dense_lr: float = 0.02,
    embedding_lr: float = 0.02,
    seed: int = 0,
) -> TextCnn:
    """Train on texts labelled 0 or 1, using SGD for the embeddings and Adam for the other weights.

    If either class is missing, training is skipped and the model predicts the smoothed prior of
    label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    model = _initialize_model(texts, labels, rng)
    if len(set(labels.tolist())) < 2:
        model.output[:] = 0
        return model
    first_moments = [np.zeros_like(weights) for weights in model.dense()]
    second_moments = [np.zeros_like(weights) for weights in model.dense()]
    for step in range(1, steps + 1):
        batch = rng.integers(len(texts), size=batch_size)
        dense_grads, grad_indices, embedding_grads = model.gradients(
            pa.array([texts[n] for n in batch]), labels[batch]
        )
        decay = 1 - (step - 1) / steps
        for weights, grad, m, v in zip(
            model.dense(), dense_grads, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            denom = np.sqrt(v / (1 - 0.999**step)) + 1e-6
            weights -= dense_lr * decay * m / (1 - 0.9**step) / denom
        np.subtract.at(
            model.table, grad_indices, embedding_lr * decay * embedding_grads
        )
        model.table[PADDING_INDEX] = 0
    return model


def _initialize_model(
    texts: Sequence[str], labels: np.ndarray, rng: np.random.Generator
) -> TextCnn:
    """Initialize weights, seeding each embedding's first dimension by its association with label 1.

    Max pooling backpropagates to only one position per filter, so with random initialization a rare
    but predictive word in a long text would almost never receive a gradient.
    """
    prior = (labels.sum() + 0.5) / (len(labels) + 2)
    doc_freq = np.zeros((2, EMBEDDING_TABLE_SIZE + 1), np.float32)
    for batch in iter_slices_by_size(
        np.fromiter(map(len, texts), np.int64), CHARACTERS_PER_BATCH
    ):
        indices, counts = get_embedding_indices(pa.array(texts[batch]))
        indices_by_text = np.hsplit(indices, lengths_to_offsets(counts)[1:-1])
        for text_indices, label in zip(indices_by_text, labels[batch], strict=True):
            doc_freq[label, sorted_distinct(text_indices.ravel())] += 1
    embeddings = rng.standard_normal(
        (EMBEDDING_TABLE_SIZE + 1, EMBEDDING_DIM), np.float32
    )
    embeddings *= 0.001 * doc_freq.any(axis=0)[:, None]
    embeddings[:, 0] = np.maximum(
        _wilson_lower_bound(doc_freq[1], doc_freq.sum(axis=0)) - prior, 0
    )

    mask = _filter_mask()
    filters = rng.normal(0, 0.1, mask.shape).astype(np.float32)
    filters[:, ::EMBEDDING_DIM] += 0.5
    return TextCnn(
        embeddings,
        filters * mask,
        np.zeros(len(mask), np.float32),
        rng.normal(0.1, 0.05, len(mask)).astype(np.float32),
        np.array([np.log(prior / (1 - prior))], np.float32),
    )


def _wilson_lower_bound(
    successes: np.ndarray, trials: np.ndarray, z: float = 3.0
) -> np.ndarray:
    """Return the lower bound of the Wilson score interval for a proportion."""
    margin = z * np.sqrt(
        successes * (trials - successes) / np.maximum(trials, 1) + z**2 / 4
    )
    return (successes + z**2 / 2 - margin) / (trials + z**2)


def _filter_mask() -> np.ndarray:
    widths = np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)
    return (
        np.arange((PADDING_LENGTH + 1) * EMBEDDING_DIM)
        < EMBEDDING_DIM * widths[:, None]
    )


def _pad_sequences(
    indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pad after each text and again at the end. Return the padded indices and text offsets."""
    starts = lengths_to_offsets(counts + PADDING_LENGTH)
    padded = np.full(
        (len(indices), starts[-1] + PADDING_LENGTH), PADDING_INDEX, np.int32
    )
    padded[:, concat_ranges(starts[:-1], counts)] = indices
    return padded, starts
