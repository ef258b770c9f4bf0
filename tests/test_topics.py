"""Tests for topic model training and inference on blocks of documents."""

import pytest

from takerate.operators.topics import fit_topics, build_text_blocks


def test_terms_are_deduplicated_per_block_and_all_occurrences_are_counted(spark, frame):
    blocks = build_text_blocks(
        spark.range(3000).selectExpr("id div 3 AS id", "concat('t', id % 20) AS term")
    )
    model = fit_topics(blocks, k=2, n_passes=1)
    assert [sum(row.shares) for row in model.shares(blocks).collect()] == pytest.approx(
        [150] * 20
    )

    new_docs_df = frame(
        [(7, "t0"), (7, "t1"), (7, "t2"), (7, "unheard"), (8, "unheard")],
        "id bigint, term string",
    )
    (inferred,) = model.infer(new_docs_df).collect()
    assert inferred.id == 7 and inferred.mix == pytest.approx(
        model.mixes(blocks).filter("id = 0").first().mix
    )
