"""Toxicity scores from a bidirectional GRU with attention pooling over word and character inputs.

Each word's embedding is concatenated with the pooled embeddings of its character n-grams. The network scores
overlapping windows that cover the whole text, and a document gets its maximum window score. Labels are per
document, so training alternates between selecting each document's highest-scoring window and fitting on those.
Training runs in NumPy on a bounded sample; scoring runs on the executors without a shuffle.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.llm.arrays import (
    cut_words,
    lengths_to_offsets,
    raw_bytes,
    sigmoid,
    window_hashes,
)
from takerate.llm.frames import (
    apply_batched_udf,
    materialize_and_clean_shuffle,
    whole_text,
)
from takerate.llm.labels import sample_labels, join_texts, get_valid_labels
from takerate.llm.recurrent import Adam, Weights, init_weights, run_network
from takerate.llm.suspicion import WordUsage, score_word_toxicity

WINDOW, STRIDE = 32, 24
N_HIDDEN, EMBEDDING_SIZE = 12, 8
GRAM_LENGTHS, N_GRAM_ROWS = (4, 6), 1 << 16
PUNCTUATION = " \t\n\v\f\r!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡«»¿‘’“”„…"

# Minimum document frequency for a word to get its own embedding; rarer words use only character n-grams.
MIN_WORD_DOCUMENTS = 2

N_PHASES, PHASE_STEPS, BATCH_WINDOWS = 5, 120, 96
NETWORK_RATE, EMBEDDING_RATE = 0.01, 8.0

# Assumed fraction of incorrect labels, so that the network doesn't memorise mislabelled documents.
LABEL_NOISE = 0.01

# Fraction of words per step represented only by character n-grams, to generalise to other forms of those words.
WORD_DROPOUT = 0.2

# Fraction of non-toxic windows whose inputs are zeroed, so that out-of-distribution text isn't scored as toxic.
WINDOW_DROPOUT = 0.1

PORTION_BYTES = 4 << 20
PASS_WINDOWS = 384
PASS_WORDS = 20_000


class _Windows:
    """Sliding word windows over texts. ``words`` is the vocabulary, lowercased and trimmed of punctuation."""

    def __init__(self, texts: pa.Array) -> None:
        chunks = cut_words(texts)
        normalized = pc.utf8_lower(
            pc.utf8_trim(chunks.vocabulary, PUNCTUATION)
        ).dictionary_encode()
        self.words = normalized.dictionary
        self.slots = normalized.indices.to_numpy()[chunks.slots]
        self.n_words = np.diff(chunks.bounds)
        counts = np.where(
            self.n_words > 0, 1 - (WINDOW - self.n_words).clip(max=0) // STRIDE, 0
        )
        self.bounds = lengths_to_offsets(counts)
        self.owners = np.repeat(np.arange(len(texts)), counts)
        # Shift each text's last window back so that it is full length.
        strides = (np.arange(len(self.owners)) - self.bounds[self.owners]) * STRIDE
        self._starts = chunks.bounds[self.owners] + np.minimum(
            strides, (self.n_words - WINDOW).clip(0)[self.owners]
        )
        self._ends = chunks.bounds[self.owners + 1]

    def slots_of(self, window_indices: np.ndarray | slice) -> np.ndarray:
        """Return the vocabulary indices of the given windows, shaped (step, window), with -1 for padding."""
        positions = self._starts[window_indices] + np.arange(WINDOW)[:, None]
        return np.where(
            positions < self._ends[window_indices],
            self.slots.take(positions, mode="clip"),
            -1,
        )

    def worst(self, scores: np.ndarray) -> np.ndarray:
        """Return the index of the highest-scoring window of each text that has words."""
        return np.lexsort((scores, self.owners))[self.bounds[1:][self.n_words > 0] - 1]

    def usage(self, labels: np.ndarray) -> WordUsage:
        """Compute word occurrence statistics, given a boolean toxicity label for each text."""
        n_words = len(self.words)
        occurrences = (
            np.repeat(np.arange(len(labels)), self.n_words) * n_words + self.slots
        )
        doc_indices, vocab_indices = np.divmod(
            pc.unique(occurrences).to_numpy(), max(n_words, 1)
        )
        return WordUsage(
            self.words,
            np.bincount(vocab_indices, minlength=n_words),
            doc_indices[labels[doc_indices]],
            vocab_indices[labels[doc_indices]],
        )


class _CharNgrams:
    """Character n-grams of space-padded words, hashed to rows of an embedding table."""

    def __init__(self, words: pa.Array) -> None:
        data, offsets = raw_bytes(words)
        max_length = max(GRAM_LENGTHS)
        self._lengths = np.diff(offsets) + 1
        self._starts = lengths_to_offsets(self._lengths)[:-1]
        padded = np.insert(data, np.repeat(offsets, max_length), 0x20).astype(np.uint64)
        # An n-gram begins at the space before a word and at each of its bytes.
        shifts = (max_length - 1) * (1 + np.arange(len(words)))
        positions = np.arange(self._lengths.sum()) + np.repeat(shifts, self._lengths)
        self._rows = [
            (window_hashes(padded, n)[positions] % N_GRAM_ROWS).astype(np.intp)
            for n in GRAM_LENGTHS
        ]
        self._scale = (len(GRAM_LENGTHS) * self._lengths[:, None]).astype(
            np.float32
        ) ** -0.5

    def pool(self, table: np.ndarray) -> np.ndarray:
        """Pool the n-gram embeddings into one vector per word."""
        return (
            np.add.reduceat(
                sum(table.take(rows, axis=0) for rows in self._rows), self._starts
            )
            * self._scale
        )

    def adjust(self, table: np.ndarray, updates: np.ndarray) -> None:
        """Propagate each word vector's update to its n-gram embeddings, in place."""
        ngram_updates = np.repeat(updates * self._scale, self._lengths, axis=0)
        for rows in self._rows:
            np.add.at(table, rows, ngram_updates)


class ToxicityModel(NamedTuple):
    """Embedding tables and network weights. Out-of-vocabulary words map to the all-zero last row of ``word_table``."""

    vocabulary: pa.Array
    word_table: np.ndarray
    gram_table: np.ndarray
    network: Weights

    def word_rows(self, words: pa.Array) -> np.ndarray:
        """Look up each word's row index in ``word_table``."""
        return (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )

    def window_logits(self, windows: _Windows) -> np.ndarray:
        """Compute the logit of every window."""
        vectors = np.zeros((len(windows.words) + 1, 2 * EMBEDDING_SIZE), np.float32)
        vectors[:-1, :EMBEDDING_SIZE] = self.word_table[self.word_rows(windows.words)]
        for start in range(0, len(windows.words), PASS_WORDS):
            words = windows.words[start : start + PASS_WORDS]
            vectors[start : start + len(words), EMBEDDING_SIZE:] = _CharNgrams(
                words
            ).pool(self.gram_table)
        logits = np.empty(len(windows.owners))
        for start in range(0, len(logits), PASS_WINDOWS):
            batch = slice(start, start + PASS_WINDOWS)
            vocab_indices = windows.slots_of(batch)
            logits[batch], _ = run_network(
                self.network,
                vectors.take(vocab_indices, axis=0).swapaxes(1, 2),
                vocab_indices >= 0,
            )
        return logits

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text from 0 to 1. Texts without words score 0."""
        windows = _Windows(texts)
        logits = self.window_logits(windows)
        scores = np.zeros(len(texts))
        scores[windows.n_words > 0] = sigmoid(logits[windows.worst(logits)])
        return scores


class _Trainer:
    """Gradient descent on windows. Embeddings use plain SGD rather than Adam, so rare ones barely change."""

    def __init__(
        self, model: ToxicityModel, windows: _Windows, rng: np.random.Generator
    ) -> None:
        self._model = model
        self._windows = windows
        self._rng = rng
        self._optimiser = Adam(model.network)
        self._rows = model.word_rows(windows.words)

    def step(self, batch: np.ndarray, is_toxic: np.ndarray, lr_scale: float) -> None:
        """Take one gradient step on a batch's logistic loss, scaling the learning rates by ``lr_scale``."""
        model = self._model
        vocab_indices = self._windows.slots_of(batch)
        mask = vocab_indices >= 0
        unique_indices, inverse = np.unique(vocab_indices[mask], return_inverse=True)
        rows = np.where(
            self._rng.random(len(unique_indices)) < WORD_DROPOUT,
            -1,
            self._rows[unique_indices],
        )
        ngrams = _CharNgrams(self._windows.words.take(unique_indices))
        inputs = np.zeros((*vocab_indices.shape, 2 * EMBEDDING_SIZE), np.float32)
        inputs[mask] = np.hstack(
            [model.word_table[rows], ngrams.pool(model.gram_table)]
        )[inverse]
        is_dropped = ~is_toxic & (self._rng.random(len(batch)) < WINDOW_DROPOUT)
        inputs[:, is_dropped] = 0

        logits, backward = run_network(
            model.network, inputs.swapaxes(1, 2), mask, learning=True
        )
        soft_targets = sigmoid(
            logits
            + np.where(is_toxic, 1, -1).astype(np.float32)
            * math.log(1 / LABEL_NOISE - 1)
        )
        gradients, d_inputs = backward((sigmoid(logits) - soft_targets) / len(logits))
        d_inputs[..., is_dropped] = 0

        self._optimiser.step(gradients, lr_scale * NETWORK_RATE)
        updates = np.zeros((len(unique_indices), 2 * EMBEDDING_SIZE), np.float32)
        np.add.at(
            updates, inverse, -lr_scale * EMBEDDING_RATE * d_inputs.swapaxes(1, 2)[mask]
        )
        np.add.at(model.word_table, rows, updates[:, :EMBEDDING_SIZE])
        model.word_table[-1] = 0
        ngrams.adjust(model.gram_table, updates[:, EMBEDDING_SIZE:])


def train_model(texts: pa.Array, labels: np.ndarray, seed: int = 0) -> ToxicityModel:
    """Train on texts with boolean toxicity labels. All scores are near 0 unless both classes contain words."""
    rng = np.random.default_rng(seed)
    windows = _Windows(texts)
    usage = windows.usage(labels)
    word_scores = score_word_toxicity(usage, LABEL_NOISE)

    frequent_indices = np.flatnonzero(usage.n_documents >= MIN_WORD_DOCUMENTS)
    word_table, gram_table = (
        np.zeros((size, EMBEDDING_SIZE), np.float32)
        for size in (len(frequent_indices) + 1, N_GRAM_ROWS)
    )
    word_table[:-1] = word_scores[frequent_indices, None]
    network = init_weights(2 * EMBEDDING_SIZE, N_HIDDEN, rng)
    model = ToxicityModel(
        windows.words.take(frequent_indices), word_table, gram_table, network
    )
    is_toxic = labels[windows.owners]
    if is_toxic.all() or not is_toxic.any():
        network["output"][:], network["output_bias"][:] = 0, -20
        return model

    trainer = _Trainer(model, windows, rng)
    clean_windows = np.flatnonzero(~is_toxic)
    window_scores = (
        np.append(word_scores, 0)
        .astype(np.float32)[windows.slots_of(slice(None))]
        .max(axis=0)
    )
    for lr_schedule in (
        np.linspace(1, 0, N_PHASES * PHASE_STEPS).reshape(N_PHASES, -1).tolist()
    ):
        top_windows = windows.worst(window_scores)
        pools = (
            top_windows[is_toxic[top_windows]],
            top_windows[~is_toxic[top_windows]],
            clean_windows,
        )
        for lr_scale in lr_schedule:
            batch = np.concatenate(
                [rng.choice(pool, BATCH_WINDOWS // len(pools)) for pool in pools]
            )
            trainer.step(batch, is_toxic[batch], lr_scale)
        window_scores = model.window_logits(windows)
    # Batches oversample toxic windows, so recalibrate the bias on whole documents, under a normal prior.
    top_windows = windows.worst(window_scores)
    shifts = np.linspace(-8, 8, 161)
    probs = LABEL_NOISE + (1 - 2 * LABEL_NOISE) * sigmoid(
        window_scores[top_windows] + shifts[:, None]
    )
    log_likelihoods = np.log(np.where(is_toxic[top_windows], probs, 1 - probs)).sum(
        axis=1
    )
    network["output_bias"] += shifts[np.argmax(log_likelihoods - shifts**2 / 2)]
    return model


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2500,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Train on a sample of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``label``).

    The sample is capped at ``max_per_label`` documents per label and ``max_bytes`` of text, which also bounds
    the model's size. Sampling is hash-based, never truncates a text, and deduplicates identical texts.
    """
    candidates = materialize_and_clean_shuffle(
        join_texts(docs, sample_labels(get_valid_labels(docs, labels), max_per_label))
    )
    sizes = candidates.groupBy(F.xxhash64("text"), F.octet_length("text")).agg(
        F.min("doc_id")
    )
    selected_ids, remaining_bytes = [], max_bytes
    for _, n_bytes, doc_id in sorted(sizes.collect()):
        if n_bytes <= remaining_bytes:
            selected_ids.append(doc_id)
            remaining_bytes -= n_bytes
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )
    sample = (
        candidates.join(F.broadcast(selected_ids_df), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    return train_model(
        sample["text"].combine_chunks(), sample["label"].to_numpy() == 1, seed
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the ``toxicity`` column, a score from 0 to 1.

    The score depends only on the text, so null or duplicate ids and duplicate rows have no effect. Text that is
    null or has no words scores 0.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(ToxicityModel(*broadcast_model.value).scores(texts))

    return docs.withColumn(
        "toxicity",
        apply_batched_udf(score_batch, "double", whole_text(), PORTION_BYTES),
    )
