"""Tests for data quality checks, source metadata, quarantine and delimited file ingestion."""

import csv
import logging
from itertools import product

import pytest

from takerate.operators.checks import (
    NotNull,
    RowCheck,
    Unique,
    ValidationError,
    validate,
)
from takerate.plans.corrections.deliveries import delivery_file_parse
from takerate.plans.orders.cleaning import order_items_clean, orders_typed
from takerate.plans.quality.raw_zone import load_file, load_folder
from takerate.plans.traffic.access_log import access_log_parse
from takerate.session import setting
from takerate.sources.delimited import read_delimited, write_delimited
from takerate.sources.metadata import SourceFile, read_metadata
from takerate.sources.tables import read_table
from tests.support import assert_rows_equal, list_parquet_files, collect_sorted_rows

METADATA = """
shops:
  delimiter: ';'
  validations:
    id: [null, unique]
sales:
  partition: {column: day, type: date}
"""


class PositiveRule(RowCheck, kind="positive"):
    def is_bad(self, value):
        return value.try_cast("double") <= 0


@pytest.fixture
def metadata(tmp_path):
    def load_metadata(yaml_text=METADATA):
        (tmp_path / "metadata.yml").write_text(yaml_text)
        return read_metadata(tmp_path / "metadata.yml")

    return load_metadata


@pytest.fixture
def files(tmp_path):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    (source_dir / "shops.csv").write_text('id;name\n1;"a;""b""\nc"\n2;\n')
    (source_dir / "sales.csv").write_text(
        "day|amount\n2021-01-05 10:00:00| 7 \n05/01/2021|x\n"
    )
    return source_dir


def test_validation_error_reports_all_failed_checks_on_a_column(spark):
    df = spark.createDataFrame(
        [("a",), ("a",), ("",), (None,), (" nan ",), (" ",), ("n/d",)], "code string"
    )
    with pytest.raises(
        ValidationError, match="'null' on codes.code.*'unique' on codes.code"
    ) as exc_info:
        validate("codes", df, [NotNull("code"), Unique("code")])
    assert [(result.n_rows, result.bad_rows) for result in exc_info.value.results] == [
        (7, 3),
        (7, 4),
    ]


def test_metadata_supports_custom_checks_and_composite_keys(spark, metadata):
    sources = metadata(
        "pairs: {validations: {b: [positive], 'a, b': [unique], a: [unique]}}"
    )
    df = spark.createDataFrame([(1, 1), (1, -2)], "a int, b int")
    results = validate("pairs", df, sources["pairs"].checks, fatal=False)
    assert [(result.column_name, result.bad_rows) for result in results] == [
        ("b", 1),
        ("a,b", 0),
        ("a", 2),
    ]


@pytest.mark.parametrize(
    "text", ["t: {validations: {a: [uniqe]}}", "t: {delimeter: ','}"]
)
def test_metadata_rejects_unknown_checks_and_keys(metadata, text):
    with pytest.raises(ValueError, match="unknown"):
        metadata(text)


@pytest.mark.parametrize(
    ("n_files", "split_bytes"), [(8, "128m"), (1, "1k"), (2, "1k")]
)
def test_delimited_round_trip_preserves_special_characters(
    spark, tmp_path, n_files, split_bytes
):
    # Synthetic data: every length-three sequence of characters that could break a CSV parser.
    texts = map("".join, product('"|\\\n\r\t #\0\u2028a😀', repeat=3))
    df = spark.createDataFrame(
        [(text, text[::-1]) for text in texts], "first string, last string"
    )
    write_delimited(df.repartition(n_files), str(tmp_path / "texts.csv"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", split_bytes):
        assert collect_sorted_rows(
            read_delimited(spark, str(tmp_path / "texts.csv"))
        ) == collect_sorted_rows(df)


@pytest.mark.parametrize(
    ("ending", "quoted"),
    [
        ("\n", '"a|b"'),
        ("\n", '"\n1|x\n"'),
        ("\r\n", '"a\r\n\r\n""b"""'),
        ("\r", '"a\rb"'),
    ],
)
def test_large_file_loads_in_parallel_and_preserves_text(
    spark, warehouse, tmp_path, ending, quoted
):
    path = tmp_path / "notes.csv"
    fields = ['3" cable', quoted, "", " padded "]
    lines = [
        "id|note",
        *(f"{row_id}|{fields[row_id % 4]}" for row_id in range(2000)),
        "",
    ]
    path.write_bytes(ending.join(lines).encode())
    small_splits = setting(spark, "spark.sql.files.maxPartitionBytes", "4k")
    with small_splits, setting(spark, "spark.sql.adaptive.enabled", "false"):
        load_file(warehouse, str(path), SourceFile("notes"))
    table = warehouse.raw("notes")
    assert len(list_parquet_files(table.path)) > 1 and table.read().count() == 2000
    with path.open(newline="") as file:
        assert_rows_equal(
            table.read().fillna(""), list(csv.reader(file, delimiter="|"))[1:]
        )


def test_load_by_day_overwrites_only_partitions_present_in_file(
    spark, warehouse, metadata, files
):
    def load_sales(*lines):
        (files / "sales.csv").write_text("\n".join(["day|amount", *lines]))
        load_folder(warehouse, str(files), metadata(), by_day=True)
        return collect_sorted_rows(warehouse.raw("sales").read(), "amount")

    load_folder(warehouse, str(files), metadata())
    initial_files = list_parquet_files(warehouse.raw("sales").path)
    first_result = load_sales(
        "2021-02-01|a", "2021-02-01|a", "2021-02-02|b", "someday|c"
    )
    assert first_result == [(" 7 ",), ("a",), ("a",), ("b",), ("x",)]
    assert (
        load_sales("2021-02-01|d")
        == load_sales("2021-02-01|d")
        == [(" 7 ",), ("b",), ("d",), ("x",)]
    )
    assert initial_files < list_parquet_files(warehouse.raw("sales").path)
    assert collect_sorted_rows(
        spark.read.parquet(f"{warehouse.location}/quarantine/sales")
    ) == [("someday", "c")]


def test_load_folder_applies_metadata_and_skips_undeclared_files(
    warehouse, metadata, files, caplog
):
    (files / "notes.csv").write_text("x\n1\n")
    with caplog.at_level(logging.INFO, "takerate"):
        load_folder(warehouse, str(files), metadata())
    assert (
        "skipping notes.csv" in caplog.text
        and "check 'unique' on shops.id passed" in caplog.text
    )
    assert not warehouse.raw("notes").exists()
    assert collect_sorted_rows(warehouse.raw("shops").read()) == [
        ("1", 'a;"b"\nc'),
        ("2", None),
    ]
    sales_df = warehouse.raw("sales").read().selectExpr("amount", "string(partition)")
    assert collect_sorted_rows(sales_df) == [(" 7 ", "2021-01-05"), ("x", None)]


def test_reload_overwrites_and_append_applies_only_to_unpartitioned_tables(
    warehouse, metadata, files
):
    def load_and_count(**options):
        load_folder(warehouse, str(files), metadata(), **options)
        return (
            warehouse.raw("shops").read().count(),
            warehouse.raw("sales").read().count(),
        )

    assert load_and_count() == load_and_count() == (2, 2)
    assert load_and_count(append=True) == (4, 2)


def test_failed_validation_preserves_existing_table(warehouse, files):
    source_file = SourceFile("shops", ";", checks=(Unique("id"),))
    path = files / "shops.csv"
    load_file(warehouse, str(path), source_file)
    path.write_text("id;name\n7;x\n7;y\n")
    with pytest.raises(ValidationError, match="'unique' on shops.id"):
        load_file(warehouse, str(path), source_file)
    assert collect_sorted_rows(warehouse.raw("shops").read(), "id") == [("1",), ("2",)]


def test_missing_source_directory_raises(warehouse, metadata, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_folder(warehouse, str(tmp_path / "nowhere"), metadata())


def test_every_order_row_is_either_typed_or_quarantined(spark, awkward_dir, tmp_path):
    typed_df = orders_typed(spark, awkward_dir, quarantine_dir=str(tmp_path))
    rejected_df = spark.read.parquet(str(tmp_path))
    assert (
        typed_df.count() + rejected_df.count()
        == read_table(spark, awkward_dir, "pedido").count()
    )
    malformed_rows = collect_sorted_rows(
        rejected_df.filter("id_pedido = 13"), "vr_total_pago", "failing_columns"
    )
    assert malformed_rows == [("12,50", ("vr_total_pago",))]


def test_quarantined_items_list_all_failing_columns(spark, awkward_dir, tmp_path):
    order_items_clean(spark, awkward_dir, quarantine_dir=str(tmp_path))
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path)).filter("id_pedido = 13"), "failing_columns"
    )
    assert rejected_rows == [(("id_produto",),), (("quantidade", "vr_unitario"),)]


def test_rejected_delivery_lines_include_line_number_and_reason(
    spark, awkward_dir, tmp_path
):
    delivery_file_parse(spark, awkward_dir, quarantine_dir=str(tmp_path))
    reasons = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path)).filter("nm_arquivo = 'file_1.csv'"),
            "nr_linha",
            "reason",
        )
    )
    assert [reasons[line] for line in (9, 10, 11)] == [
        "unreadable dt_pedido",
        "too few fields",
        "too many fields",
    ]


def test_malformed_log_lines_are_quarantined_once(spark, awkward_dir, tmp_path):
    access_log_parse(spark, awkward_dir, quarantine_dir=str(tmp_path))
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path)), "id_acesso") == [
        (log_id,) for log_id in range(504, 514)
    ]
