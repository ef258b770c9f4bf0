"""Load a folder of delimited source files into the raw zone, driven by source metadata."""

import logging
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.functions.parsing import parse_date
from takerate.functions.text import null_if_empty
from takerate.operators.checks import CheckResult, ValidationError, validate
from takerate.operators.quarantine import quarantine
from takerate.queries import query
from takerate.scratch import materialize, new_folder, short_lived_intermediates
from takerate.session import run_concurrently, ensure_min_parallelism, create_literal_df
from takerate.sources.delimited import read_delimited, write_delimited
from takerate.sources.files import list_folder
from takerate.sources.metadata import SourceFile, read_metadata
from takerate.sources.tables import Tables, folder_tables
from takerate.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Metadata = Mapping[str, SourceFile]


class LoadOutcome(NamedTuple):
    """Validation results and load status for one source file."""

    table_name: str
    results: list[CheckResult]
    refused: bool = False


def store_raw(
    warehouse: Warehouse,
    source: SourceFile,
    df: DataFrame,
    append: bool = False,
    by_day: bool = False,
    check: Callable[[DataFrame], object] | None = None,
) -> None:
    """Write ``df`` to ``raw.NAME`` as strings, overwriting the table by default.

    The input is computed once, and ``check`` may raise to reject it. ``append`` applies only to unpartitioned
    tables. With ``by_day``, a table partitioned by day has only the dates present in ``df`` overwritten, and
    rows without a valid date are quarantined in ``quarantine/NAME``.
    """
    raw_df = df.withColumns(
        {name: null_if_empty(df[name].cast("string")) for name in df.columns}
    )
    table = warehouse.raw(
        source.name, partition_by="partition" if source.partition_column else None
    )
    if source.partition_column:
        partition_col = F.col(source.partition_column)
        raw_df = raw_df.withColumn(
            "partition",
            parse_date(partition_col) if source.partition_by_day else partition_col,
        )
    should_append = append and not source.partition_column
    overwrite_partitions = by_day and source.partition_by_day
    if not should_append and not overwrite_partitions:
        table.replace(raw_df, check=check)
        return
    raw_df = materialize(raw_df)
    if check is not None:
        check(raw_df)
    if should_append:
        table.append(raw_df)
        return
    if not (invalid_date_df := raw_df.filter(F.isnull("partition"))).isEmpty():
        quarantine(
            invalid_date_df.drop("partition"),
            f"{warehouse.location}/quarantine/{source.name}",
        )
    table.replace_partitions(raw_df.dropna(subset="partition"))


def load_file(
    warehouse: Warehouse,
    path: str,
    source: SourceFile,
    strict: bool = True,
    append: bool = False,
    by_day: bool = False,
) -> list[CheckResult]:
    """Parse a source file once, validate it and write it with ``store_raw``.

    If ``strict``, a failed check raises ``ValidationError`` and leaves the existing table unchanged.
    """
    results: list[CheckResult] = []

    def run_checks(parsed_df: DataFrame) -> None:
        results.extend(validate(source.name, parsed_df, source.checks, fatal=strict))

    with short_lived_intermediates(warehouse.spark):
        df = read_delimited(warehouse.spark, path, source.delimiter, source.multiline)
        store_raw(warehouse, source, df, append, by_day, run_checks)
    return results


def load_folder(
    warehouse: Warehouse,
    folder: str,
    metadata: Metadata,
    strict: bool = True,
    append: bool = False,
    by_day: bool = False,
) -> list[LoadOutcome]:
    """Load every ``NAME.csv`` defined in the metadata. A rejected file does not stop the others from loading."""
    sources = {f"{name}.csv": source for name, source in metadata.items()}
    file_names = list_folder(warehouse.spark, folder)
    if not file_names:
        raise FileNotFoundError(f"no source files in {folder}")
    for file_name in file_names:
        if file_name not in sources:
            log.warning("skipping %s: the metadata doesn't describe it", file_name)

    def try_load_file(file_name: str) -> LoadOutcome:
        source = sources[file_name]
        try:
            results = load_file(
                warehouse, f"{folder}/{file_name}", source, strict, append, by_day
            )
            return LoadOutcome(source.name, results)
        except ValidationError as error:
            log.error("refusing %s: %s", file_name, error)
            return LoadOutcome(source.name, error.results, refused=True)

    return run_concurrently(
        warehouse.spark, try_load_file, [name for name in file_names if name in sources]
    )


def export_source_files(tables: Tables, metadata: Metadata, folder: str) -> None:
    """Write tables as the delimited files that ``load_folder`` reads."""
    dfs = {name: tables[name] for name in metadata}

    def export_table(name: str) -> None:
        write_delimited(
            ensure_min_parallelism(dfs[name]),
            f"{folder}/{name}.csv",
            metadata[name].delimiter,
        )

    run_concurrently(next(iter(dfs.values())).sparkSession, export_table, dfs)


def raw_zone_stats(warehouse: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Count rows and source text characters per raw table and partition."""

    def get_row_lengths(name: str) -> DataFrame:
        df = warehouse.raw(name).read()
        partition = F.col("partition") if "partition" in df.columns else F.lit(None)
        n_chars = sum(
            zero_if_null(F.length(column)).cast("bigint")
            for column in df.drop("partition").columns
        )
        return df.select(
            F.lit(name).alias("table_name"),
            partition.cast("string").alias("partition_value"),
            n_chars.alias("n_chars"),
        )

    return (
        reduce(DataFrame.union, map(get_row_lengths, table_names))
        .groupBy("table_name", "partition_value")
        .agg(F.count("*").alias("n_rows"), F.sum("n_chars").alias("n_chars"))
    )


def validation_report(
    warehouse: Warehouse, outcomes: Sequence[LoadOutcome]
) -> DataFrame:
    """Report the failed checks and current raw table row count for each source file."""

    def build_report_row(outcome: LoadOutcome) -> tuple:
        table = warehouse.raw(outcome.table_name)
        failed = [
            f"{result.column_name}:{result.check_name}"
            for result in outcome.results
            if not result.passed
        ]
        exists = table.exists()
        return (
            outcome.table_name,
            len(outcome.results),
            sorted(failed),
            exists,
            table.read().count() if exists else 0,
        )

    return create_literal_df(
        warehouse.spark,
        run_concurrently(warehouse.spark, build_report_row, outcomes),
        "table_name string, n_checks bigint, failed_checks array<string>, loaded boolean, n_rows_stored bigint",
    )


def _load_through_files(
    spark: SparkSession, data_dir: str, strict: bool
) -> tuple[Warehouse, list[LoadOutcome]]:
    warehouse = Warehouse.scratch(spark)
    metadata = read_metadata()
    folder = new_folder(spark, "source-files")
    export_source_files(folder_tables(spark, data_dir), metadata, folder)
    return warehouse, load_folder(warehouse, folder, metadata, strict)


@query
def warehouse_raw_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the source files into the raw zone, report failed checks and return per-partition statistics."""
    warehouse, outcomes = _load_through_files(spark, data_dir, strict=False)
    return raw_zone_stats(warehouse, [outcome.table_name for outcome in outcomes])


@query
def warehouse_raw_load_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw zone with strict validation: a file that fails a check is rejected and creates no table."""
    return validation_report(*_load_through_files(spark, data_dir, strict=True))
