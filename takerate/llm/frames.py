"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from takerate.llm.arrays import portions
from takerate.scratch import materialize
from takerate.session import apply_defaults, ensure_min_parallelism, setting

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``data_dir/NAME.parquet``, ensuring that text tables have enough partitions to use every core."""
    apply_defaults(spark)
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    return df if name == "labels" else ensure_min_parallelism(df)


def whole_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name), F.lit(""))


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def row_key() -> Column:
    """Build a null-safe join key from the document id and a hash of the text."""
    return F.struct(F.col("doc_id"), F.xxhash64(whole_text()).alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of that name."""
    struct_col = unique_column_name(df, "fields")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def select_one_per_key(
    docs: DataFrame, key: Column, selected_keys: DataFrame
) -> DataFrame:
    """Return one arbitrary row of ``docs`` per ``key`` value found in the single-column ``selected_keys``."""
    key_col = unique_column_name(docs, "key")
    row_number_col = unique_column_name(docs, "place")
    matched_docs = docs.withColumn(key_col, key).join(
        selected_keys.toDF(key_col), key_col, "left_semi"
    )
    # Spark applies the window limit within each task first, so even millions of duplicates do not cause skew.
    ranked_docs = matched_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(key_col).orderBy(key_col)),
    )
    return ranked_docs.filter(F.col(row_number_col) == 1).drop(key_col, row_number_col)


def apply_batched_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column,
    batch_bytes: int,
) -> Column:
    """Apply ``func``, which returns one result per text, as an Arrow UDF in sub-batches to bound task memory."""

    @F.arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(batch) for batch in portions(texts, batch_bytes)])

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    return apply_in_batches.asNondeterministic()(text)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and delete its shuffle files so they do not accumulate on disk across a job's steps."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return materialize(df)
