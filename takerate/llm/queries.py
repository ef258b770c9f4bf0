"""Reports that run the corpus operators on a directory with ``documents``, ``labels`` and ``pages`` tables.

Reports contain digests instead of texts and token ids, so results are cheap to store and compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.llm.credentials import (
    INFERRED,
    PATTERN_KINDS,
    find_secrets,
    label_tokens,
    learn_formats,
)
from takerate.llm.exact_duplicates import find_exact_duplicates, sha256
from takerate.llm.frames import read_corpus, normalize_whitespace
from takerate.llm.labels import in_fold
from takerate.llm.near_duplicates import find_near_duplicates
from takerate.llm.packing import tokenize_and_split, pack_pieces
from takerate.llm.page_text import extract_main_text
from takerate.llm.quality import score_quality
from takerate.llm.sentence_pieces import decode_pieces, encode_pieces
from takerate.llm.substrings import remove_repeated_passages
from takerate.llm.toxicity import fit_toxicity, score_toxicity

# (number of folds, index of the held-out fold)
QUALITY_FOLD, TOXICITY_FOLD = (5, 0), (3, 1)
QUALITY_PASS_MARK, TOXICITY_MARK = 0.3, 0.7

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out_fold: tuple[int, int]
) -> DataFrame:
    """Read ``label_col`` from the ``labels`` table as ``label``, excluding the held-out fold."""
    labels = read_corpus(spark, data_dir, "labels")
    return labels.filter(~in_fold(*held_out_fold)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _select_predictions(
    scored: DataFrame, score: Column, held_out_fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        in_fold(*held_out_fold).alias("held_out"),
        score.alias("score"),
        predicted,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, pass/fail prediction and held-out flag."""
    labels = read_training_labels(spark, data_dir, "quality", QUALITY_FOLD)
    scored = score_quality(
        read_corpus(spark, data_dir), labels, pass_mark=QUALITY_PASS_MARK
    )
    return _select_predictions(scored, F.col("score"), QUALITY_FOLD, QUALITY_PASS_MARK)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, toxic/non-toxic prediction and held-out flag."""
    docs = read_corpus(spark, data_dir)
    model = fit_toxicity(
        docs, read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _select_predictions(
        score_toxicity(docs, model), F.col("toxicity"), TOXICITY_FOLD, TOXICITY_MARK
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word passages seen in earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_corpus(spark, data_dir))
    digest = sha256(F.rtrim(normalize_whitespace(F.col("text"))))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first document with the same text after whitespace normalisation."""
    return find_exact_duplicates(read_corpus(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_corpus(spark, data_dir))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches.

    ``max_log_odds`` ranks documents by their most likely credential candidate, and is null if there are none.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    docs = read_corpus(spark, data_dir)
    return find_secrets(docs, learn_formats(label_tokens(docs))).select(
        "doc_id",
        *map(count_secrets, PATTERN_KINDS),
        sha256(
            format_spans(F.filter("secrets", lambda span: span.kind != INFERRED))
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size("candidates").cast("bigint").alias("n_candidates"),
        F.array_max("candidates.log_odds").alias("max_log_odds"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's placement in 2,048-token sequences, with a checksum of its token ids."""
    pieces = tokenize_and_split(
        read_corpus(spark, data_dir), get_tokenizer_path(BYTE_PAIR_FILE, tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sentence_piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = get_tokenizer_path(SENTENCE_PIECE_FILE, tokenizer_dir)
    return decode_pieces(
        encode_pieces(read_corpus(spark, data_dir), model_path), model_path
    ).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256(F.col("text")).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's article as plain text, one line per block."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_lines")
