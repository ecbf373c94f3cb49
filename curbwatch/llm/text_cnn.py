"""A convolutional text classifier in numpy (Kim, "CNNs for Sentence Classification", 2014).

Each word embedding is the sum of several rows of a hashed embedding table. Some are indexed by
hashes of the full word, which limits the effect of a single collision, and others by its prefixes,
which inflected forms share. Filters of several widths are convolved over the text, keeping only the
top activations of each (k-max pooling; Kalchbrenner et al., 2014). A single phrase can therefore
determine the score regardless of text length, while a word that is offensive only in some contexts
needs supporting evidence from other words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from curbwatch.llm.ordinal import sigmoid
from curbwatch.llm.texts import ALPHANUMERIC, TextBatch, mix64

_TABLE_BITS = 19
_DIMENSIONS = 8
_KERNEL_WIDTHS = (1, 2, 3)
_FILTERS_PER_WIDTH = 8
_POOL_TOP_K = 3
# Activations within this relative tolerance are treated as a repeated phrase and pooled once.
_ACTIVATION_TOLERANCE = 1e-5
_ROWS_PER_WORD = 2
_STEM_BYTES = (4, 5, 6, 7)
# Number of words per convolution block; bounds memory usage on very long texts.
_BLOCK_WORDS = 1 << 14

_BATCH_SIZE = 32
_EPOCHS = 12
_MAX_STEPS = 400
_LEARNING_RATE = 0.1
# Maximum number of distinct words per text counted towards a shared embedding row.
_MAX_WORD_FORMS = 8


@dataclass(frozen=True)
class _HashedWords:
    """Embedding table indices (``rows``, one column per word) and each word's text index."""

    rows: np.ndarray
    owners: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: TextBatch) -> _HashedWords:
        texts = texts.lowered()
        words = texts.words(ALPHANUMERIC)
        word_hashes = texts.hashes(words.starts, words.ends)
        hashes = [
            word_hashes << np.uint64(_TABLE_BITS * i) for i in range(_ROWS_PER_WORD)
        ]
        prefixes = texts.heads(words.starts, words.ends)
        hashes += [mix64(prefixes << np.uint64(64 - 8 * size)) for size in _STEM_BYTES]
        rows = (np.stack(hashes) >> np.uint64(64 - _TABLE_BITS)).view(np.int64)
        return cls(rows, words.owners, words.bounds)

    def windows(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices for the widest window at each start, and a within-text mask."""
        positions = starts[..., None] + np.arange(max(_KERNEL_WIDTHS))
        in_bounds = positions < self.bounds[self.owners[starts] + 1][..., None]
        return np.where(in_bounds, positions, starts[..., None]), in_bounds


@dataclass
class TextCNN:
    """The model parameters. Narrower filters are zero-padded to the maximum kernel width."""

    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: float

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, seed: int = 0) -> TextCNN:
        """Train on boolean labels using mini-batch stochastic gradient descent.

        Classes are sampled in proportion to the square roots of their sizes, so the minority class
        is learnt without heavily inflating its prior. If either class is missing, the model always
        predicts the smoothed positive rate, which is below 0.5 when there are no positives.
        """
        rng = np.random.default_rng(seed)
        class_indices = [np.flatnonzero(~labels), np.flatnonzero(labels)]
        model = cls._initial(_compute_feature_evidence(texts, labels), rng)
        if not all(map(len, class_indices)):
            model.output_weights[:] = 0
            model.output_bias = float(
                np.log((labels.sum() + 0.25) / ((~labels).sum() + 0.75))
            )
            return model
        class_weights = np.sqrt([len(indices) for indices in class_indices])
        sample_sizes = np.ceil(
            _BATCH_SIZE * class_weights / class_weights.sum()
        ).astype(int)
        num_steps = min(_EPOCHS * -(-len(labels) // _BATCH_SIZE), _MAX_STEPS)
        for step in range(num_steps):
            batch = np.concatenate([*map(rng.choice, class_indices, sample_sizes)])
            words = _HashedWords.of(TextBatch.of(texts.take(batch)))
            model._descend(
                words, labels[batch], _LEARNING_RATE * (1 - step / num_steps)
            )
        return model

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Predict positive-class probabilities. Texts without words activate no filters."""
        pooled, _ = self._winners(_HashedWords.of(texts))
        return self._output(pooled)

    @classmethod
    def _initial(cls, evidence: np.ndarray, rng: np.random.Generator) -> TextCNN:
        """Initialise the model, seeding the embeddings with feature evidence.

        Max pooling passes gradients only to the words it selects, so their initial ranking matters.
        """
        table = np.zeros((1 << _TABLE_BITS, _DIMENSIONS), np.float32)
        table[:, 0] = evidence
        # Add noise so that pooling does not treat two forms of one stem as a repeated word.
        table[:, 1] = rng.normal(0, 0.01, len(table))
        mask = _filter_mask()
        filters = rng.normal(0, 0.1, mask.shape)
        filters[:, :, 0] += 1 / mask[:, :, 0].sum(axis=1, keepdims=True)
        biases = -rng.uniform(0, 1, len(mask)).astype(np.float32)
        output_weights = np.full((_POOL_TOP_K, len(mask)), 1 / len(mask) / _POOL_TOP_K)
        return cls(
            table, (filters * mask).astype(np.float32), biases, output_weights, -1.0
        )

    def _embed(self, rows: np.ndarray) -> np.ndarray:
        return sum(self.table.take(indices, axis=0) for indices in rows)

    def _responses(self, words: _HashedWords) -> Iterator[tuple]:
        """Convolve the words in blocks.

        Yields each block's start, text indices, text offsets and activations (one row per filter).
        """
        kernel = self.filters.reshape(len(self.filters), -1)
        for start in range(0, len(words.owners), _BLOCK_WORDS):
            text_ids = words.owners[start : start + _BLOCK_WORDS]
            positions, in_bounds = words.windows(start + np.arange(len(text_ids)))
            embeddings = self._embed(
                words.rows[:, start : start + len(text_ids) + max(_KERNEL_WIDTHS)]
            )
            inputs = embeddings.take(positions - start, axis=0)
            inputs[~in_bounds] = 0
            text_starts = np.flatnonzero(np.diff(text_ids, prepend=-1))
            yield start, text_ids[text_starts], text_starts, kernel @ inputs.reshape(
                len(text_ids), -1
            ).T

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(np.tensordot(pooled, self.output_weights) + self.output_bias)

    def _winners(self, words: _HashedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return pooled activations and their window starts, both shaped (texts, k, filters)."""
        pooled = np.zeros(
            (len(words.bounds) - 1, *self.output_weights.shape), np.float32
        )
        pool_indices = np.zeros(pooled.shape, np.int64)
        for start, text_ids, text_starts, activations in self._responses(words):
            activations += self.filter_biases[:, None]
            top_values, top_indices = _k_max_pool(activations, text_starts)
            top_indices += start
            # Only the first text in a block can continue from the previous block.
            text_id = text_ids[0]
            top_values[:1], selected = _k_max_pool(
                np.vstack([pooled[text_id], top_values[0]]).T, text_starts[:1]
            )
            top_indices[0] = np.take_along_axis(
                np.vstack([pool_indices[text_id], top_indices[0]]), selected[0], axis=0
            )
            pooled[text_ids], pool_indices[text_ids] = top_values, top_indices
        return pooled, pool_indices

    def _descend(
        self, words: _HashedWords, labels: np.ndarray, learning_rate: float
    ) -> None:
        """Take one SGD step on the mean cross-entropy. Only pooled windows receive gradients."""
        pooled, pool_indices = self._winners(words)
        grad_logits = learning_rate * (self._output(pooled) - labels) / len(labels)
        grad_pooled = grad_logits[:, None, None] * self.output_weights * (pooled > 0)
        self.output_weights -= np.tensordot(grad_logits, pooled, 1)
        self.output_bias -= grad_logits.sum()
        if not len(words.owners):
            return
        positions, in_bounds = words.windows(pool_indices)
        rows = words.rows[:, positions]
        grad_windows = (grad_pooled[..., None] * in_bounds)[..., None].astype(
            np.float32
        )
        grad_embeddings = grad_windows * self.filters
        self.filters -= (grad_windows * self._embed(rows)).sum(
            axis=(0, 1)
        ) * _filter_mask()
        self.filter_biases -= grad_pooled.sum(axis=(0, 1))
        np.subtract.at(
            self.table,
            rows,
            np.broadcast_to(grad_embeddings, (*rows.shape, _DIMENSIONS)),
        )


def _k_max_pool(
    activations: np.ndarray, segment_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k distinct positive values and their indices, per column segment and row.

    Both arrays have shape (segments, k, rows) and are zero-padded if fewer than k values qualify.
    Modifies ``activations`` in place.
    """
    values = np.zeros((len(segment_starts), _POOL_TOP_K, len(activations)), np.float32)
    indices = np.zeros(values.shape, np.int64)
    lengths = np.diff(segment_starts, append=activations.shape[1])
    for rank in range(_POOL_TOP_K):
        maxima = np.maximum(np.maximum.reduceat(activations, segment_starts, axis=1), 0)
        is_max = activations > np.repeat(
            maxima * (1 - _ACTIVATION_TOLERANCE), lengths, axis=1
        )
        rows, columns = np.divmod(np.flatnonzero(is_max), activations.shape[1])
        values[:, rank] = maxima.T
        indices[np.searchsorted(segment_starts, columns, "right") - 1, rank, rows] = (
            columns
        )
        activations[rows, columns] = 0
    return values, indices


def _filter_mask() -> np.ndarray:
    """Return a mask of trainable filter weights, shaped (filters, max width, dimensions)."""
    width_mask = (
        np.arange(max(_KERNEL_WIDTHS))
        < np.repeat(_KERNEL_WIDTHS, _FILTERS_PER_WIDTH)[:, None]
    )
    return np.repeat(width_mask[:, :, None], _DIMENSIONS, axis=2)


def _compute_feature_evidence(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return a lower bound on how far each embedding row's positive rate exceeds the base rate.

    Each distinct word in a text counts as one occurrence, so a stem with many forms can be learnt
    from few texts.
    """
    counts = np.zeros((2, 1 << _TABLE_BITS))
    for label in (False, True):
        for chunk in TextBatch.of(texts.filter(labels == label)).chunks():
            words = _HashedWords.of(chunk)
            keys = words.owners << _TABLE_BITS | words.rows
            _, form_indices = np.unique(
                keys[0] << _TABLE_BITS | words.rows[1], return_index=True
            )
            keys, form_counts = np.unique(keys[:, form_indices], return_counts=True)
            rows = keys & (1 << _TABLE_BITS) - 1
            weights = np.minimum(form_counts, _MAX_WORD_FORMS)
            counts[int(label)] += np.bincount(rows, weights, counts.shape[1])
    # Lower bound of the Wilson score interval, at three standard deviations.
    positives = counts[1]
    total = counts.sum(axis=0)
    z = 3.0
    margin = z * np.sqrt(positives * counts[0] / np.maximum(total, 1) + z * z / 4)
    lower_bound = (positives + z * z / 2 - margin) / (total + z * z)
    return np.maximum(lower_bound - labels.sum() / max(len(labels), 1), 0)
