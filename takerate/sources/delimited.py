"""Read and write delimited text files with a header row and standard CSV quoting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from takerate.functions.money import zero_if_null
from takerate.operators.running import with_running_aggregates
from takerate.scratch import materialize

DELIMITER = "|"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Maximum rows per part file, so that each file is small enough for a single task to read.
PART_ROWS = 200_000


def csv_options(delimiter: str = DELIMITER, multiline: bool = True) -> dict[str, str]:
    """Return CSV options that round-trip any text, except that empty strings are read back as null."""
    return {
        "header": "true",
        "sep": delimiter,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "multiLine": str(multiline).lower(),
        "timestampNTZFormat": TIME_FORMAT,
    }


def _ends_in_quotes(line: Column, delimiter: str) -> Column:
    """Check whether a record's first line ends inside a quoted field. Only a leading quote opens a quoted field."""
    separator_pattern = rf"\Q{delimiter}\E"
    open_quote_pattern = '"(?:[^"]++|"")*+'
    field_pattern = f'(?:{open_quote_pattern}"|(?!"))(?:(?!{separator_pattern}).)*+{separator_pattern}'
    return line.contains('"') & line.rlike(
        rf"(?s)\A(?:{field_pattern})*+{open_quote_pattern}\z"
    )


def _detect_line_ending(spark: SparkSession, path: str) -> str:
    (first_line,) = spark.read.text(path, lineSep="\n").select("value").first() or ("",)
    return (
        "\r"
        if "\r" in first_line[:-1]
        else "\r\n" if first_line.endswith("\r") else "\n"
    )


def _read_multiline_records(
    spark: SparkSession, path: str, delimiter: str, line_ending: str
) -> DataFrame:
    """Read lines in parallel and reassemble them into one ``text`` row per record, excluding headers.

    Each line preserves, toggles or resets the quote state (inside or outside a quoted field). The state at
    the start of a line is therefore derived from the most recent reset and the number of toggles since then.
    """
    position_cols = (
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start"),
        F.monotonically_increasing_id(),
    )
    raw_df = spark.read.text(path, lineSep=line_ending).select("value", *position_cols)
    lines_df = materialize(raw_df.toDF("value", "file", "split", "line"))
    partition_cols = ["file"]
    order_cols = ["split", "line"]

    opens_quote, stays_quoted = (
        _ends_in_quotes(F.concat(F.lit(quote), "value"), delimiter)
        for quote in ("", '"')
    )
    transitions_df = lines_df.select(
        *partition_cols,
        *order_cols,
        opens_quote.alias("opens"),
        stays_quoted.alias("stays"),
    )
    opens_col = F.col("opens")
    stays_col = F.col("stays")
    toggles_df = with_running_aggregates(
        transitions_df,
        partition_cols,
        order_cols,
        sums={"n_flips": (opens_col & ~stays_col).cast("int")},
        include_current=False,
    )
    reset_marker = F.when(
        opens_col == stays_col,
        F.struct(
            *order_cols, (F.col("n_flips") + opens_col.cast("int")).alias("parity")
        ),
    )
    quote_state_df = with_running_aggregates(
        toggles_df,
        partition_cols,
        order_cols,
        maxima={"settled": reset_marker},
        include_current=False,
    )
    record_start_flag = 1 - (F.col("n_flips") + zero_if_null("settled.parity")) % 2
    record_ids_df = with_running_aggregates(
        quote_state_df, partition_cols, order_cols, sums={"record": record_start_flag}
    ).select("line", "record")

    record_text = F.array_join(
        F.array_sort(F.collect_list(F.struct(*order_cols, "value")))["value"],
        line_ending,
    )
    records_df = (
        lines_df.join(record_ids_df, "line")
        .groupBy("file", "record")
        .agg(F.rtrim(record_text, F.lit("\r")).alias("text"))
    )
    records_df = materialize(records_df.filter(F.col("text") != ""))
    headers_df = records_df.groupBy("file").agg(F.min("record").alias("record"))
    return records_df.join(headers_df, ["file", "record"], "left_anti").select("text")


def read_delimited(
    spark: SparkSession, path: str, delimiter: str = DELIMITER, multiline: bool = True
) -> DataFrame:
    """Read a file or folder of part files as string columns named by the header. Large files are read in parallel.

    Spark's CSV reader can only split a file when multiline mode is off. Splittable input is scanned for
    embedded line breaks and, if any are found, its lines are reassembled into records before parsing. Set
    ``multiline=False`` to skip the scan when no field can contain a line break.
    """
    single_line_reader = spark.read.options(**csv_options(delimiter, multiline=False))
    if not multiline:
        return single_line_reader.csv(path)
    multiline_df = spark.read.options(**csv_options(delimiter)).csv(path)
    lines_df = spark.read.text(path)
    line_ending = _detect_line_ending(spark, path)
    # The multiline reader would normalize any other line ending inside a field to LF.
    if (
        line_ending == "\n"
        and lines_df.rdd.getNumPartitions() <= multiline_df.rdd.getNumPartitions()
    ):
        return multiline_df
    if lines_df.filter(_ends_in_quotes(F.col("value"), delimiter)).isEmpty():
        return single_line_reader.schema(multiline_df.schema).csv(path)
    fields = F.from_csv(
        "text",
        multiline_df.schema.toDDL(),
        csv_options(delimiter, multiline=False) | {"header": "false"},
    )
    return (
        _read_multiline_records(spark, path, delimiter, line_ending[-1])
        .select(fields.alias("fields"))
        .select("fields.*")
    )


def write_delimited(df: DataFrame, folder: str, delimiter: str = DELIMITER) -> None:
    """Write part files of at most ``PART_ROWS`` rows to ``folder``, which must not already exist."""
    df.write.options(**csv_options(delimiter), maxRecordsPerFile=PART_ROWS).csv(folder)
