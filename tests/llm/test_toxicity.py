"""Test the toxicity network's gradients against finite differences, and its scores on held-out texts.

The insults in this file are nonsense words made up for the tests.
"""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from takerate.llm.frames import read_corpus
from takerate.llm.labels import in_fold
from takerate.llm.queries import TOXICITY_FOLD, toxicity_scores, read_training_labels
from takerate.llm.recurrent import init_weights, run_network
from takerate.llm.toxicity import fit_toxicity, score_toxicity, train_model
from tests.llm.corpus import edge_case_rows, random_text
from tests.support import collect_sorted_rows

INSULTS = ("grubwit", "dozzard", "fleepjack")


@pytest.fixture(scope="module")
def model():
    rng = random.Random(3)
    toxic_mask = np.arange(400) % 4 == 0
    insults = [rng.choice(INSULTS) if is_toxic else "" for is_toxic in toxic_mask]
    texts = [
        f"{random_text(rng, rng.randint(0, 60))} {insult} {random_text(rng, rng.randint(0, 60))}"
        for insult in insults
    ]
    return train_model(pa.array(texts), toxic_mask)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.5, values.shape)
        for name, values in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 2))
    mask = np.arange(5)[:, None] < [5, 3]
    d_outputs = np.array([1.0, -2.0])
    gradients, d_inputs = run_network(weights, inputs, mask, learning=True)[1](
        d_outputs
    )
    for values, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        perturbation = 1e-6 * rng.normal(size=values.shape)
        losses = []
        for step in (1, -2, 1):
            values += step * perturbation
            losses.append(run_network(weights, inputs, mask)[0] @ d_outputs)
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-4
        )


def test_detects_single_insult_anywhere_in_long_text(model, rng):
    words = random_text(rng, 5000).split()
    positions = [*range(0, 70), 2500, *range(4970, 5001)]
    texts = [
        " ".join([*words[:position], "Dozzard!", *words[position:]])
        for position in positions
    ]
    assert model.scores(pa.array(texts)).min() > 0.7
    assert (
        model.scores(
            pa.array(
                [
                    " ".join(words),
                    *(random_text(rng, length) for length in range(1, 80)),
                ]
            )
        ).max()
        < 0.3
    )


def test_classifies_held_out_documents(spark, medium_dir):
    assert (
        read_training_labels(spark, medium_dir, "toxic", TOXICITY_FOLD)
        .filter(in_fold(*TOXICITY_FOLD))
        .isEmpty()
    )
    labels_df = read_corpus(spark, medium_dir, "labels")
    held_out_df = (
        toxicity_scores(spark, medium_dir).filter("held_out").join(labels_df, "doc_id")
    )
    positive_rates = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert positive_rates[0] <= 0.05 and positive_rates[1] >= 0.5


def test_scores_all_edge_case_rows_by_text(odd_documents, no_documents, model):
    scored_df = score_toxicity(
        odd_documents.withColumn("toxicity", F.lit("extra")), model
    )
    scores = collect_sorted_rows(scored_df, "doc_id", "toxicity")
    assert scored_df.columns == [*odd_documents.columns, "toxicity"] and len(
        scores
    ) == len(edge_case_rows())
    assert all(0 <= score < 0.7 for _, score in scores) and [
        dict(scores)[doc_id] for doc_id in (1, 2, 3)
    ] == [0, 0, 0]
    assert dict(scores)[5] == pytest.approx(dict(scores)[6], rel=1e-4)
    assert score_toxicity(no_documents, model).isEmpty()


@pytest.mark.parametrize(
    "known",
    [
        [],
        [(4, 1)],
        [(1, 1), (5, 0), (None, 1), (6, None), (4, 0), (4, 1)],
        [(7, 1), (5, 0)],
    ],
)
def test_flags_nothing_without_valid_examples_of_both_classes(
    odd_documents, labels, known
):
    model = fit_toxicity(odd_documents, labels(known), max_bytes=10_000)
    assert score_toxicity(odd_documents, model).filter("toxicity > 0.001").isEmpty()
