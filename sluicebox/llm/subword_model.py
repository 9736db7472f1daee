"""A binary text classifier: mean-pooled subword embeddings followed by a linear softmax layer.

This is the fastText model from Joulin et al., "Bag of Tricks for Efficient Text Classification"
(2016). Each word and its character n-grams are hashed to rows of the embedding table, so an
out-of-vocabulary spelling still shares most rows with spellings seen in training.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from sluicebox.llm.arrays import (
    hash_ngrams,
    lengths_to_offsets,
    tokenize_normalized,
    mix64,
    expand_counts,
)

_ROW_BITS = 22
TABLE_ROWS = 2**_ROW_BITS
_NGRAM_LENGTHS = (3, 4, 5, 6)

# Exponential decay rates for Adam's first and second moment estimates.
_ADAM_BETA1 = 0.9
_ADAM_BETA2 = 0.999


class SparseEntries(NamedTuple):
    """A sparse COO matrix of each embedding row's relative frequency among a text's subwords."""

    texts: np.ndarray
    rows: np.ndarray
    shares: np.ndarray


class SubwordBags(NamedTuple):
    """Bag-of-subwords features as two sparse matrices: text by word and word by embedding row."""

    texts: np.ndarray
    text_words: np.ndarray
    shares: np.ndarray
    words: np.ndarray
    rows: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array) -> SubwordBags:
        tokens = tokenize_normalized(texts)
        encoded = pa.array(tokens.hashes.values).dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        word_to_token = np.zeros(len(hashes), np.int64)
        word_to_token[word_ids] = np.arange(len(word_ids))
        words, ngram_hashes = _ngrams(
            tokens.texts.values,
            tokens.starts[word_to_token],
            tokens.ends[word_to_token],
        )
        words = np.concatenate([np.arange(len(hashes)), *words])
        rows = np.concatenate(
            [
                (part >> 64 - _ROW_BITS).view(np.int64)
                for part in (hashes, *ngram_hashes)
            ]
        )

        text_ids = expand_counts(tokens.hashes.lengths)[0]
        pairs, counts = np.unique(text_ids << 32 | word_ids, return_counts=True)
        text_ids = pairs >> 32
        word_ids = pairs & 2**32 - 1
        subword_totals = np.bincount(text_ids, counts * np.bincount(words)[word_ids])
        return cls(
            text_ids,
            word_ids,
            counts / subword_totals[text_ids],
            words,
            rows,
            len(texts),
        )

    def mean(self, row_values: np.ndarray) -> np.ndarray:
        """Average `row_values` over each text's subwords. Texts without subwords get zero."""
        word_sums = np.bincount(self.words, row_values[self.rows])
        return np.bincount(
            self.texts, self.shares * word_sums[self.text_words], self.size
        )

    def entries(self) -> SparseEntries:
        """Return the product of the two sparse matrices."""
        subword_counts = np.bincount(self.words)
        pairs, offsets = expand_counts(subword_counts[self.text_words])
        rows_by_word = self.rows[np.argsort(self.words, kind="stable")]
        rows = rows_by_word[
            lengths_to_offsets(subword_counts)[self.text_words[pairs]] + offsets
        ]
        keys, inverse = np.unique(
            self.texts[pairs] * TABLE_ROWS + rows, return_inverse=True
        )
        return SparseEntries(
            *np.divmod(keys, TABLE_ROWS), np.bincount(inverse, self.shares[pairs])
        )


def _ngrams(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """Return the word IDs and hashes of all character n-grams of space-padded words, by length."""
    byte_word_ids, offsets = expand_counts(ends - starts)
    word_bytes = data[starts[byte_word_ids] + offsets]
    padded = (
        np.insert(word_bytes, lengths_to_offsets(ends - starts), 0x20)
        .tobytes()
        .decode(errors="replace")
    )
    code_points = np.frombuffer(padded.encode("utf-32-le"), "<u4")
    word_ids = np.cumsum(code_points == 0x20) - 1
    ngram_word_ids, ngram_hashes = [], []
    for length in _NGRAM_LENGTHS:
        hashes = hash_ngrams(code_points, length)
        valid_starts = np.flatnonzero(
            word_ids[: len(hashes)] == word_ids[length - 2 :][: len(hashes)]
        )
        ngram_word_ids.append(word_ids[valid_starts])
        ngram_hashes.append(mix64(hashes[valid_starts]))
    return ngram_word_ids, ngram_hashes


class SubwordModel(NamedTuple):
    """The non-zero `embeddings`, their sorted `rows` in the table, and the softmax layer."""

    rows: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds_table(self) -> np.ndarray:
        """Project each embedding through the linear layer, which commutes with mean pooling."""
        table = np.zeros(TABLE_ROWS, np.float32)
        table[self.rows] = self.embeddings @ (self.weights[:, 1] - self.weights[:, 0])
        return table

    def probabilities(self, bags: SubwordBags, table: np.ndarray) -> np.ndarray:
        """Return the softmax probability of class 1, given this model's `log_odds_table`."""
        return _sigmoid(bags.mean(table) + self.bias[1] - self.bias[0])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class TrainingBatch(NamedTuple):
    """Features and `labels` for a batch of complete texts. Rows index into the trained rows."""

    entries: SparseEntries
    labels: np.ndarray


def loss_gradient(
    examples: Iterable[TrainingBatch], log_odds: np.ndarray
) -> np.ndarray:
    """Return the summed cross-entropy gradient w.r.t. `log_odds` (one per row, then the bias)."""
    gradient = np.zeros(len(log_odds))
    for (text_ids, rows, frequencies), labels in examples:
        means = np.bincount(text_ids, frequencies * log_odds[rows], len(labels))
        errors = _sigmoid(means + log_odds[-1]) - labels
        np.add.at(gradient, rows, frequencies * errors[text_ids])
        gradient[-1] += errors.sum()
    return gradient


def train(
    rows: np.ndarray,
    labels: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    embedding_dim: int = 8,
    steps: int = 300,
    learning_rate: float = 0.2,
    weight_decay: float = 1e-4,
) -> SubwordModel:
    """Jointly fit the embeddings and softmax layer with full-batch Adam on summed cross-entropy.

    Only the sorted table `rows` are trained; the others stay zero. `gradient_fn` returns the
    `loss_gradient` over all examples, which may be distributed. Text vectors are never computed:
    with two classes, one scalar per row is enough for the forward and backward passes.
    """
    embeddings = np.zeros((len(rows), embedding_dim))
    weights = np.random.default_rng(0).normal(size=(embedding_dim, 2))
    bias = np.log([len(labels) - labels.sum() + 1, labels.sum() + 0.5])
    parameters = (embeddings, weights, bias)
    class_signs = np.array([-1.0, 1.0])
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in parameters]
    for step in range(1, steps + 1):
        logit_grads = gradient_fn(
            np.append(embeddings @ weights @ class_signs, bias @ class_signs)
        )
        row_grads = logit_grads[:-1]
        gradients = (
            np.outer(row_grads, weights @ class_signs) + weight_decay * embeddings,
            np.outer(row_grads @ embeddings, class_signs) + weight_decay * weights,
            logit_grads[-1] * class_signs,
        )
        for param, gradient, (first_moment, second_moment) in zip(
            parameters, gradients, moments
        ):
            first_moment += (1 - _ADAM_BETA1) * (gradient - first_moment)
            second_moment += (1 - _ADAM_BETA2) * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _ADAM_BETA2**step)) + 1e-9
            param -= learning_rate * first_moment / (1 - _ADAM_BETA1**step) / scale
    return SubwordModel(rows, embeddings, weights, bias)
