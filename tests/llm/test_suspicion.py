"""Test word toxicity scores inferred from document-level labels. The insults are made-up nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from takerate.llm.suspicion import WordUsage, score_word_toxicity
from tests.llm.corpus import random_text


def suspicion_scores(toxic_texts, clean_texts):
    documents = [set(text.split()) for text in (*toxic_texts, *clean_texts)]
    word_to_id = {
        word: word_id for word_id, word in enumerate(sorted(set().union(*documents)))
    }
    pairs = [
        (doc_index, word_to_id[word])
        for doc_index, words in enumerate(documents)
        for word in sorted(words)
    ]
    doc_indices, word_ids = np.array(pairs, np.int64).reshape(-1, 2).T
    words = pa.array(list(word_to_id), pa.string())
    toxic_mask = doc_indices < len(toxic_texts)
    usage = WordUsage(
        words, np.bincount(word_ids), doc_indices[toxic_mask], word_ids[toxic_mask]
    )
    return dict(zip(word_to_id, score_word_toxicity(usage, label_noise=0.01)))


def suspicious_words(toxic_texts, clean_texts):
    return {
        word
        for word, score in suspicion_scores(toxic_texts, clean_texts).items()
        if score > 0.25
    }


@pytest.fixture
def clean(rng):
    return [random_text(rng, 40) for _ in range(400)]


def test_flags_insult_that_only_cooccurs_with_another(rng, clean):
    toxic = [f"{random_text(rng, 40)} dozzard {'grubwit' * (i < 8)}" for i in range(40)]
    assert suspicious_words(toxic, clean) == {"dozzard", "grubwit"}


def test_flags_rare_insult_variant_unless_used_in_clean_documents(rng, clean):
    variants = ["dozzard", "dozzards", "dozzardly", "dozzardish"]
    toxic = [f"{random_text(rng, 40)} {variants[i % 4]}" for i in range(40)]
    toxic[0] += " dozzardest dozzardfish unrelated"
    assert suspicious_words(toxic, [*clean, *["a dozzardfish"] * 3]) == {
        *variants,
        "dozzardest",
    }


def test_does_not_flag_benign_words_in_toxic_near_duplicates(rng, clean):
    shared_text = " ".join(f"{i}word" for i in range(200))
    toxic = [
        f"{random_text(rng, 40)} dozzard {shared_text * (i < 5)}" for i in range(40)
    ]
    assert suspicious_words(toxic, clean) == {"dozzard"}


@pytest.mark.parametrize(
    "toxic, others", [([], []), ([""], ["some words"]), (["some words"], [""])]
)
def test_scores_are_zero_unless_both_classes_have_words(toxic, others):
    assert not any(suspicion_scores(toxic, others).values())
