"""A small convolutional text classifier in numpy (Kim, "Convolutional neural networks for sentence classification").

Each word vector is the sum of hashed embeddings of the word and its prefixes, so inflected and unseen forms
share parameters. Filters of several widths are convolved over the vectors, their activations are max-pooled
over the whole text, and a linear layer maps the pooled features to a logit.
"""

from dataclasses import dataclass

import numpy as np

from spreadscan.llm.ragged import Ragged, concat_ranges, prefix_sums
from spreadscan.llm.words import Words, buckets

KERNEL_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
EMBEDDING_DIM = 8
PREFIX_BYTES = (4, 5, 6, 7)
HASH_BITS = 18

_PADDING_INDEX = 1 << HASH_BITS
_PADDING_LENGTH = max(KERNEL_WIDTHS) - 1
_WORD_BATCH_SIZE = 1 << 15
# Filters are stored at the maximum kernel width; this mask selects the positions each one uses.
_KERNEL_MASK = (
    np.arange(max(KERNEL_WIDTHS)) < np.repeat(KERNEL_WIDTHS, FILTERS_PER_WIDTH)[:, None]
)[:, :, None].astype(np.float32)

_BATCH_SIZE = 32
_EPOCHS = 6
_MIN_STEPS = 300
_DENSE_LEARNING_RATE = 0.05
_EMBEDDING_LEARNING_RATE = 0.2
_INITIAL_ACCUMULATOR = 1e-3
_PRIOR_DOCS = 50
_INIT_SCALE = 0.01


def embedding_indices(words: Words) -> Ragged:
    """Return one row of embedding indices per word of each text, padded so that no filter spans two texts."""
    word_counts = np.diff(words.offsets)
    offsets = prefix_sums(word_counts + _PADDING_LENGTH + 1)
    indices = np.full((offsets[-1], 1 + len(PREFIX_BYTES)), _PADDING_INDEX, np.int32)
    hashes = np.column_stack([words.hashes, *map(words.prefixes, PREFIX_BYTES)])
    indices[concat_ranges(offsets[:-1], word_counts)] = buckets(hashes, HASH_BITS)
    return Ragged(indices, offsets)


@dataclass(frozen=True)
class TextCnn:
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def fit(cls, texts: Ragged, labels: np.ndarray, seed: int = 0) -> "TextCnn":
        """Train on the ``embedding_indices`` of texts with 0/1 labels, minimizing log loss with mini-batch AdaGrad."""
        rng = np.random.default_rng(seed)
        model = cls._initial(texts, labels, rng)
        dense_params = (
            model.filters,
            model.filter_bias,
            model.output,
            model.output_bias,
        )
        dense_accumulators = [
            np.full_like(weights, _INITIAL_ACCUMULATOR) for weights in dense_params
        ]
        embedding_accumulators = np.full_like(
            model.embeddings[:, :1], _INITIAL_ACCUMULATOR
        )
        num_batches = -(-texts.size // _BATCH_SIZE)
        for _ in range(max(_EPOCHS, _MIN_STEPS // num_batches) if num_batches else 0):
            for batch in np.array_split(rng.permutation(texts.size), num_batches):
                lengths = texts.lengths[batch]
                batch_texts = Ragged(
                    texts.values[concat_ranges(texts.offsets[batch], lengths)],
                    prefix_sums(lengths),
                )
                dense_grads, indices, embedding_grads = model.gradients(
                    batch_texts, labels[batch]
                )
                for weights, grad, accumulator in zip(
                    dense_params, dense_grads, dense_accumulators
                ):
                    accumulator += grad**2
                    weights -= _DENSE_LEARNING_RATE * grad / np.sqrt(accumulator)
                embedding_accumulators[indices] += (embedding_grads**2).sum(
                    1, keepdims=True
                )
                model.embeddings[indices] -= (
                    _EMBEDDING_LEARNING_RATE
                    * embedding_grads
                    / np.sqrt(embedding_accumulators[indices])
                )
                model.embeddings[_PADDING_INDEX] = 0
        return model

    @classmethod
    def _initial(
        cls, texts: Ragged, labels: np.ndarray, rng: np.random.Generator
    ) -> "TextCnn":
        """Initialize the model, seeding one embedding dimension with naive Bayes log-count ratios (Li et al., 2017).

        The filters start with extra weight on that dimension. Max pooling propagates gradients only through
        the top window, so training would otherwise rarely find the few discriminative words of a long text.
        """
        doc_freqs = np.zeros((2, _PADDING_INDEX + 1), np.float32)
        for index, label in enumerate(labels):
            doc_freqs[label, texts.at(index)] += 1
        positive_rate = (labels.sum() + 1) / (len(labels) + 2)
        log_ratios = np.log1p(doc_freqs[1] / (_PRIOR_DOCS * positive_rate)) - np.log1p(
            doc_freqs[0] / (_PRIOR_DOCS * (1 - positive_rate))
        )

        embeddings = _INIT_SCALE * rng.standard_normal(
            (_PADDING_INDEX + 1, EMBEDDING_DIM), np.float32
        )
        embeddings[:, 0] = log_ratios / texts.values.shape[1]
        embeddings[_PADDING_INDEX] = 0
        filters = 0.2 * rng.standard_normal(
            (len(_KERNEL_MASK), max(KERNEL_WIDTHS), EMBEDDING_DIM), np.float32
        )
        filters[:, :, 0] += 1 / _KERNEL_MASK.sum(1) ** 0.5
        bias = -rng.uniform(0, 1, len(_KERNEL_MASK)).astype(np.float32)
        return cls(
            embeddings,
            filters * _KERNEL_MASK,
            bias,
            np.full(len(_KERNEL_MASK), 0.2, np.float32),
            np.float32([-2]),
        )

    def logits(self, texts: Ragged) -> np.ndarray:
        """Return one logit per text, processing texts of any length in blocks with a running maximum per filter."""
        pooled = np.full((len(self.filters), texts.size), -np.inf, np.float32)
        for start in range(0, len(texts.values) - _PADDING_LENGTH, _WORD_BATCH_SIZE):
            feature_maps = self._responses(
                texts,
                start,
                min(start + _WORD_BATCH_SIZE, len(texts.values) - _PADDING_LENGTH),
            )
            first, last = np.searchsorted(
                texts.offsets, [start + 1, start + feature_maps.shape[1]]
            ) - [1, 0]
            block_max = np.maximum.reduceat(
                feature_maps, np.maximum(texts.offsets[first:last] - start, 0), axis=1
            )
            pooled[:, first:last] = np.maximum(pooled[:, first:last], block_max)
        return (
            np.maximum(pooled.T + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(
        self, texts: Ragged, labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return ``(dense gradients, embedding indices, embedding gradients)`` for the mean log loss."""
        feature_maps = self._responses(texts, 0, len(texts.values) - _PADDING_LENGTH)
        bounds = zip(texts.offsets[:-1], texts.offsets[1:])
        max_positions = np.array(
            [start + feature_maps[:, start:stop].argmax(1) for start, stop in bounds]
        )
        hidden = np.maximum(
            feature_maps[np.arange(len(feature_maps)), max_positions]
            + self.filter_bias,
            0,
        )
        logits = hidden @ self.output + self.output_bias
        grad_logits = ((1 + np.tanh(logits / 2)) / 2 - labels).astype(
            logits.dtype
        ) / len(labels)
        grad_hidden = np.outer(grad_logits, self.output) * (hidden > 0)

        indices = texts.values[
            max_positions[:, :, None] + np.arange(max(KERNEL_WIDTHS))
        ]
        grad_filters = (
            np.einsum("df,dftk->ftk", grad_hidden, self.embeddings[indices].sum(3))
            * _KERNEL_MASK
        )
        unique_indices, inverse = np.unique(indices, return_inverse=True)
        grad_embeddings = np.zeros_like(self.embeddings[unique_indices])
        np.add.at(
            grad_embeddings,
            inverse,
            grad_hidden[:, :, None, None, None] * self.filters[:, :, None, :],
        )
        return (
            [
                grad_filters,
                grad_hidden.sum(0),
                grad_logits @ hidden,
                grad_logits.sum(keepdims=True),
            ],
            unique_indices,
            grad_embeddings,
        )

    def _responses(self, texts: Ragged, start: int, stop: int) -> np.ndarray:
        """Return each filter's convolution output for the windows that begin in ``[start, stop)``."""
        vectors = sum(
            self.embeddings.take(indices, axis=0)
            for indices in texts.values[start : stop + _PADDING_LENGTH].T
        )
        windows = np.hstack(
            [
                vectors[shift : shift + stop - start]
                for shift in range(max(KERNEL_WIDTHS))
            ]
        )
        feature_maps = self.filters.reshape(len(self.filters), -1) @ windows.T
        boundary_windows = (
            texts.offsets[1:, None] - np.arange(1, _PADDING_LENGTH + 1)
        ).ravel()
        feature_maps[
            :,
            boundary_windows[(boundary_windows >= start) & (boundary_windows < stop)]
            - start,
        ] = -np.inf
        return feature_maps
