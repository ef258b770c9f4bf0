"""Latent Dirichlet allocation using variational EM (Blei et al. 2003), with the model stored in a table.

Documents are partitioned into blocks once. In each pass, a block receives the weights of its distinct terms and
computes topic responsibilities for the terms of each document. These are summed per term, with partial aggregation
within each block. Only the topic totals are collected to the driver, so neither vocabulary size nor document count
is limited. The functions that run on executors don't depend on this package.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from takerate.operators.blocks import Blocks, Chunks, in_blocks
from takerate.operators.factorization import random_vector, vector_sum
from takerate.scratch import (
    materialize,
    materialize_bucketed,
    release,
    short_lived_shuffles,
)
from takerate.session import get_shuffle_partitions

# With a sparser prior, a term gets stuck in the topic assigned to its first few documents.
TERM_PRIOR = 0.5
TEXT_ITERATIONS = 30

# Term weight vectors are small, so a block can hold this many term occurrences.
BLOCK_OCCURRENCES = 8_000_000


def build_text_blocks(occurrences: DataFrame) -> Blocks:
    """Partition a materialized table of ``id`` and ``term`` into document blocks for fitting."""
    return in_blocks(
        occurrences.select("id", F.col("term").alias("other")),
        block_entries=BLOCK_OCCURRENCES,
    )


def _make_topic_inference_fn(
    totals: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]:
    """Build the E-step, which maps term weights and document lengths to topic counts and term responsibilities."""
    k = len(totals)

    def infer_topics(
        weights: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        likelihoods = weights / totals
        offsets = lengths.cumsum() - lengths
        counts = np.ones((len(lengths), k))
        for _ in range(TEXT_ITERATIONS):
            # Approximate exp(digamma(counts)) to within three percent.
            responsibilities = likelihoods * np.repeat(
                (counts + 0.5) * np.exp(-1 / counts), lengths, axis=0
            )
            responsibilities /= responsibilities.sum(axis=1, keepdims=True)
            counts = 1 / k + np.add.reduceat(responsibilities, offsets)
        return counts, responsibilities

    return infer_topics


class TopicModel(NamedTuple):
    """An LDA model: the ``weights`` of each ``term`` across ``k`` topics and the topic totals, including priors."""

    terms: DataFrame
    totals: np.ndarray

    @classmethod
    def of(cls, terms: DataFrame, k: int) -> "TopicModel":
        """Build a model from a materialized table of term weights."""
        return cls(
            terms, np.array(terms.agg(vector_sum("weights", k)).first()[0], float)
        )

    def infer(self, occurrences: DataFrame) -> DataFrame:
        """Infer the topic distribution (``mix``) of each ``id`` with at least one ``term`` in the vocabulary."""
        return self.mixes(
            build_text_blocks(
                materialize(occurrences.join(self.terms, "term", "left_semi"))
            )
        )

    def mixes(self, text_blocks: Blocks) -> DataFrame:
        """Compute the topic distribution (``mix``) of each ``id``. All terms must be in the vocabulary."""
        infer_topics = _make_topic_inference_fn(self.totals)
        k = len(self.totals)

        def compute_distributions(
            chunks: Chunks, _: pa.Array, weights: np.ndarray
        ) -> pa.Table:
            results = []
            for rows, lengths, term_indices in chunks:
                counts = infer_topics(weights[term_indices], lengths)[0]
                counts /= counts.sum(axis=1, keepdims=True)
                distributions = pa.ListArray.from_arrays(
                    np.arange(len(counts) + 1) * k, counts.ravel()
                )
                results.append(pa.table({"id": rows["id"], "mix": distributions}))
            return pa.concat_tables(results)

        return text_blocks.apply(
            self.terms,
            compute_distributions,
            f"id {dict(text_blocks.rows.dtypes)['id']}, mix array<double>",
        )

    def shares(self, text_blocks: Blocks) -> DataFrame:
        """Sum the topic responsibilities (``shares``) per block and ``term``."""
        infer_topics = _make_topic_inference_fn(self.totals)
        k = len(self.totals)

        def sum_responsibilities(
            chunks: Chunks, terms: pa.Array, weights: np.ndarray
        ) -> pa.Table:
            sums = np.zeros(weights.shape)
            for _, lengths, term_indices in chunks:
                np.add.at(
                    sums, term_indices, infer_topics(weights[term_indices], lengths)[1]
                )
            sums_array = pa.ListArray.from_arrays(
                np.arange(len(sums) + 1) * k, sums.ravel()
            )
            return pa.table({"term": terms, "shares": sums_array})

        return text_blocks.apply(
            self.terms,
            sum_responsibilities,
            f"term {dict(self.terms.dtypes)['term']}, shares array<double>",
        )


def fit_topics(
    text_blocks: Blocks, k: int, seed: int = 0, n_passes: int = 15
) -> TopicModel:
    """Fit ``k`` topics to the output of ``build_text_blocks``. Every pass uses the full corpus."""
    spark = text_blocks.rows.sparkSession
    initial_weights = F.transform(
        random_vector("other", k, seed), lambda noise: 1 + 0.2 * noise
    )
    updated_weights = F.transform(
        vector_sum("shares", k), lambda count: count + TERM_PRIOR
    ).alias("weights")
    with short_lived_shuffles(spark):
        terms = materialize_bucketed(
            text_blocks.routes.select("other", initial_weights).toDF("term", "weights"),
            "term",
        )
        for _ in range(n_passes):
            model = TopicModel.of(terms, k)
            responsibilities = model.shares(text_blocks).repartition(
                get_shuffle_partitions(spark), "term"
            )
            terms = materialize_bucketed(
                responsibilities.groupBy("term").agg(updated_weights), "term"
            )
            release(model.terms)
        return TopicModel.of(terms, k)
