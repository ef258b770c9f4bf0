"""Text tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _split_words(text: Column) -> Column:
    # Split on a single character; any other pattern would be recompiled for every row.
    return F.array_remove(F.split(text, " "), "")


def words(text: Column) -> Column:
    """Split text on spaces and line breaks into non-empty tokens, without normalizing them."""
    return _split_words(F.regexp_replace(text, r"[\n\r]", " "))


def terms(text: Column) -> Column:
    """Split text on ASCII whitespace into lowercase tokens, preserving order. Null gives an empty array."""
    return _split_words(
        F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\t-\r]", " ")
    )


def normalize_name(name: Column) -> Column:
    """Lowercase a name, then collapse and trim its whitespace. Return null if the result is empty."""
    return null_if_empty(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, since delimited files don't distinguish the two."""
    return F.nullif(text, F.lit(""))


def concat_key(*columns: str, separator: str = "|") -> Column:
    """Concatenate columns into a composite key, treating nulls as empty strings."""
    return F.concat_ws(
        separator,
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns)
    )
