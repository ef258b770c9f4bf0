"""End-to-end pipeline tests on documents with injected defects. The credential in the test data is fake."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from takerate.llm.frames import SCHEMAS
from takerate.llm.queries import BYTE_PAIR_FILE, get_tokenizer_path
from takerate.scratch import materialize
from tests.llm.corpus import edge_case_rows, random_text

pytestmark = pytest.mark.usefixtures("tokenizer_files")


@pytest.fixture
def folder(spark, tmp_path):
    def write_corpus(rows, quality_labels):
        docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
        for name, table_rows in (
            ("documents", docs),
            ("labels", [(*row, 0) for row in quality_labels]),
        ):
            spark.createDataFrame(table_rows, SCHEMAS[name]).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return str(tmp_path)

    return write_corpus


def test_pipeline_filters_deduplicates_redacts_and_tokenizes(spark, folder, rng):
    clean_docs = {
        doc_id: random_text(rng, rng.randint(100, 900)) for doc_id in range(60)
    }
    low_quality_docs = {
        doc_id: random_text(rng, 200).replace(" ", "### ") for doc_id in range(100, 130)
    }
    base_text = random_text(rng, 300)
    injected_docs = {
        200: clean_docs[1].replace(" ", "  ", 1),
        201: f"{clean_docs[2]} more",
        202: f"{base_text} password=abc123xyz",
    }
    quality_labels = [
        (doc_id, int(doc_id in clean_docs)) for doc_id in (*range(40), *range(100, 120))
    ]

    pieces_df = corpus_pipeline.run(
        spark,
        folder((clean_docs | low_quality_docs | injected_docs).items(), quality_labels),
    )

    token_ids = {}
    for row in pieces_df.orderBy("piece").collect():
        token_ids.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids.items()
    } == clean_docs | {202: f"{base_text} [REDACTED]"}


def test_intermediate_stages_preserve_schema_for_edge_case_rows(
    spark, folder, odd_documents
):
    data_dir = folder([], [])
    docs_df = odd_documents.withColumn("n_chars", F.lit(None).cast("bigint"))
    schema, counts = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        counts.append(docs_df.count())
    assert [len(edge_case_rows()) - count for count in counts[:4]] == [0, 5, 6, 6]
    assert docs_df.filter("piece = 0").count() == counts[3]


def test_empty_corpus_produces_empty_output(spark, folder):
    assert corpus_pipeline.run(spark, folder([], [])).isEmpty()
