"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous stage. Results are written to the shared directory and read
back, so losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.credentials import label_tokens, learn_formats, redact_secrets
from takerate.llm.exact_duplicates import drop_exact_duplicates
from takerate.llm.frames import read_corpus, materialize_and_clean_shuffle
from takerate.llm.near_duplicates import drop_near_duplicates
from takerate.llm.packing import tokenize_and_split, pack_pieces
from takerate.llm.quality import drop_low_quality
from takerate.llm.queries import (
    BYTE_PAIR_FILE,
    QUALITY_FOLD,
    get_tokenizer_path,
    read_training_labels,
)
from takerate.scratch import release


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranker trained on the quality labels in ``sf_dir``."""
    return drop_low_quality(
        docs, read_training_labels(spark, sf_dir, "quality", QUALITY_FOLD)
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace and keeping the first occurrence."""
    return drop_exact_duplicates(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and any tokens that match the credential formats learned from ``docs``."""
    redacted_df = redact_secrets(docs, learn_formats(label_tokens(docs)))
    return redacted_df.withColumn("n_chars", F.length("text").cast("bigint"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece with its token IDs and position in a 2,048-token sequence."""
    return pack_pieces(
        tokenize_and_split(docs, get_tokenizer_path(BYTE_PAIR_FILE))
    ).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_one_of_each_class),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each operator documents how it handles nulls, empty texts and duplicate rows. Empty input gives empty output.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        result_df = materialize_and_clean_shuffle(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs
