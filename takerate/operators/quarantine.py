"""Parse raw rows into typed columns and quarantine every invalid row."""

import logging
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takerate.functions.parsing import with_pushdown_barrier
from takerate.scratch import new_folder

log = logging.getLogger(__name__)

# Maps each required column to its parser, or to None if the column is already typed.
ColumnParsers = Mapping[str, Callable[[Column], Column] | None]


class QuarantineResult(NamedTuple):
    """Valid and rejected rows. Every input row appears in exactly one of the two."""

    valid: DataFrame
    rejected: DataFrame


def parse_columns(raw_df: DataFrame, parsers: ColumnParsers) -> DataFrame:
    """Select and parse the columns in ``parsers``. Unparseable values become null."""
    passthrough_cols = [name for name, parser in parsers.items() if parser is None]
    parsed_cols = {
        name: parser(F.col(name))
        for name, parser in parsers.items()
        if parser is not None
    }
    return raw_df.select(
        *passthrough_cols, with_pushdown_barrier(**parsed_cols)
    ).select(*parsers)


def null_column_names(columns: Mapping[str, Column]) -> Column:
    """Return an array with the names of the ``columns`` that are null in each row."""
    return F.array_compact(
        F.array(*(F.when(column.isNull(), name) for name, column in columns.items()))
    )


def quarantine_invalid_rows(
    raw_df: DataFrame, parsers: ColumnParsers
) -> QuarantineResult:
    """Split the input into parsed valid rows and raw rejected rows annotated with ``failing_columns``."""
    parsed_cols = {
        name: parser(F.col(name)) if parser else F.col(name)
        for name, parser in parsers.items()
    }
    is_invalid = F.greatest(*(column.isNull() for column in parsed_cols.values()))
    rejected_df = raw_df.filter(is_invalid).withColumn(
        "failing_columns", null_column_names(parsed_cols)
    )
    return QuarantineResult(parse_columns(raw_df, parsers).dropna(), rejected_df)


def quarantine(rejected_df: DataFrame, path: str | None = None) -> str:
    """Append rejected rows to a Parquet directory (by default a new one in scratch storage) and return its path."""
    path = path or new_folder(rejected_df.sparkSession, "quarantine")
    rejected_df.write.mode("append").parquet(path)
    log.info("rows that can't be used are set aside in %s", path)
    return path
