import os

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from takerate.scratch import materialize
from tests.llm.corpus import CLASHING_NAMES, edge_case_rows


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that materializes (ID, text) rows in three files, adding columns to test name collisions."""

    def build(rows):
        ids, texts = list(zip(*rows)) or ((), ())
        df = spark.createDataFrame(
            pa.table(
                [pa.array(ids, "int64"), pa.array(texts, "string")], ["doc_id", "text"]
            )
        )
        return materialize(
            df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("extra"))).repartition(3)
        )

    return build


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(edge_case_rows())


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])


@pytest.fixture
def labels(frame):
    return lambda rows: frame(rows, "doc_id bigint, label int")


@pytest.fixture(scope="session")
def tokenizer_files():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the tokenizer files")
