"""Word-level toxicity estimated from document-level labels.

A few insults among hundreds of words are too weak a signal for a randomly initialised network, so its word
embeddings are initialised from this estimate. The estimate is not used directly to score documents.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from takerate.llm.arrays import sigmoid

# The prior probability that a word is an insult, and the probability that a document containing one is non-toxic.
INSULT_PRIOR, HARMLESS_USE = 1e-4, 0.05

# Cap each document's evidence at this many words, so a few near-duplicates can't mark all their words as toxic.
WORDS_PER_DOCUMENT = 6

# Prefix lengths used as stems: words that share a prefix may be forms of the same word.
STEM_LENGTHS = range(3, 8)

N_BLAME_PASSES, N_BELIEF_PASSES = 20, 12


class WordUsage(NamedTuple):
    """The vocabulary (``words``), its document frequencies and its occurrences in toxic documents.

    ``owners`` and ``slots`` hold the document index and vocabulary index of each (toxic document, word) pair.
    """

    words: pa.Array
    n_documents: np.ndarray
    owners: np.ndarray
    slots: np.ndarray

    def per_word(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` over each word's toxic documents, or count those documents if no values are given."""
        return np.bincount(self.slots, values, len(self.words))

    def over_document(self, word_values: np.ndarray) -> np.ndarray:
        """For each (toxic document, word) pair, sum ``word_values`` over all words in that document."""
        return np.bincount(self.owners, word_values[self.slots])[self.owners]


def _fit_noisy_or(usage: WordUsage, label_noise: float) -> np.ndarray:
    """Fit per-word probabilities of a noisy-OR model by EM. A word that explains only one document gets zero."""
    word_probs = usage.per_word() / (usage.n_documents + 4) / 2
    for discount in np.linspace(0, 1, N_BLAME_PASSES):
        clean_probs = np.exp(usage.over_document(np.log1p(-word_probs)))
        expected_counts = usage.per_word(
            word_probs[usage.slots] / (1 - (1 - label_noise) * clean_probs)
        )
        word_probs = (expected_counts - discount).clip(0) / (usage.n_documents + 0.5)
    return word_probs


def _stem_prior(posterior: np.ndarray, stems: list[np.ndarray]) -> np.ndarray:
    """Return each word's prior: the insult rate among other words with the same stem, maximised over its stems."""
    prior = np.full(len(posterior), INSULT_PRIOR)
    for stem in stems:
        n_other_insults = np.bincount(stem, posterior)[stem] - posterior
        prior = np.maximum(
            prior, (n_other_insults - 0.5) / (np.bincount(stem)[stem] + 1)
        )
    return prior


def score_word_toxicity(usage: WordUsage, label_noise: float) -> np.ndarray:
    """Score each word's toxicity from 0 to 1. All scores are 0 unless both classes contain words.

    The noisy-OR model attributes toxicity to as few words as possible, so it misses insults that only co-occur
    with others. Its estimates are refined using how concentrated each word is in toxic documents and the
    current estimates for other words with the same stem.
    """
    if len(usage.slots) in (0, usage.n_documents.sum()):
        return np.zeros(len(usage.words))
    n_toxic = usage.per_word()
    toxic_rate = len(usage.slots) / usage.n_documents.sum()
    in_toxic_doc = n_toxic > 0
    clean_log_ratio = (usage.n_documents - n_toxic) * np.log(
        HARMLESS_USE / (1 - toxic_rate)
    )
    stems = [
        pc.utf8_slice_codeunits(usage.words, 0, n)
        .dictionary_encode()
        .indices.to_numpy()
        for n in STEM_LENGTHS
    ]
    posterior = noisy_or_probs = _fit_noisy_or(usage, label_noise)
    for _ in range(N_BELIEF_PASSES):
        n_toxic_weighted = usage.per_word(
            WORDS_PER_DOCUMENT / usage.over_document(posterior).clip(WORDS_PER_DOCUMENT)
        )
        prior = _stem_prior(posterior, stems)
        log_odds = (
            n_toxic_weighted * np.log((1 - HARMLESS_USE) / toxic_rate)
            + clean_log_ratio
            + np.log(prior / (1 - prior))
        )
        posterior = (
            posterior + np.maximum(noisy_or_probs, in_toxic_doc * sigmoid(log_odds))
        ) / 2
    return np.maximum(noisy_or_probs, posterior * noisy_or_probs.max())
