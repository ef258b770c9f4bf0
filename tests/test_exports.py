"""Tests for the files and tables exported to downstream systems."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from takerate.plans.exports.bucketed import branch_report, write_bucketed_tables
from takerate.plans.exports.documents import order_documents_export
from takerate.plans.exports.ledger import order_ledger_sorted
from takerate.plans.orders.cleaning import orders_clean, read_items
from takerate.sources.archive import read_archive
from takerate.sources.database import DatabaseTable, default_url
from tests.support import get_physical_plan, collect_sorted_rows


def read_file_lines(folder, pattern):
    return [path.read_text().splitlines() for path in sorted(folder.glob(pattern))]


def test_each_order_is_one_json_line(spark, basic_dir, tmp_path):
    order_documents_export(spark, basic_dir, folder=str(tmp_path / "out"))
    documents = [
        json.loads(line)
        for lines in read_file_lines(tmp_path / "out", "*.json")
        for line in lines
    ]
    partners = {document["id_pedido"]: document["partners"] for document in documents}
    assert len(documents) == 2 and [
        partner["id_parceiro"] for partner in partners[2]
    ] == [10, 11]
    assert partners[2][1]["items"] == [
        {"id_produto": 3, "quantidade": 2, "vr_unitario": 10}
    ]


def test_export_fails_if_output_directory_exists(spark, basic_dir, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        order_documents_export(spark, basic_dir, folder=str(tmp_path))


def test_ledger_is_sorted_by_line_number_across_files(spark, medium_dir, tmp_path):
    n_lines = order_ledger_sorted(
        spark, medium_dir, folder=str(tmp_path / "out")
    ).count()
    files = read_file_lines(tmp_path / "out", "*.csv")
    assert len(files) > 1 and all(
        lines[0].startswith("id_pedido|id_parceiro|line_number|") for lines in files
    )
    assert [int(line.split("|")[2]) for lines in files for line in lines[1:]] == list(
        range(1, n_lines + 1)
    )


def test_bucketed_tables_expose_bucket_columns_and_join_without_shuffle(
    spark, warehouse, awkward_dir
):
    reports = []
    for n_buckets in (3, 5):
        write_bucketed_tables(
            warehouse,
            orders_clean(spark, awkward_dir),
            read_items(spark, awkward_dir),
            n_buckets,
        )
        assert "hashpartitioning(id_pedido" not in get_physical_plan(
            branch_report(warehouse)
        )
        reports.append(collect_sorted_rows(branch_report(warehouse)))
    assert reports[0] == reports[1]
    bucket_columns = collect_sorted_rows(
        warehouse.describe().filter("is_bucket"), "table", "column"
    )
    assert bucket_columns == [
        ("order_items_bucketed", "id_pedido"),
        ("orders_bucketed", "id_pedido"),
    ]


def test_jdbc_export_is_rewritten_when_task_retry_duplicates_rows(spark, monkeypatch):
    table = DatabaseTable(spark, default_url(spark), "doubled_once")
    df = spark.createDataFrame(
        [(1, Decimal("0.10")), (900, Decimal("-7.00"))],
        "id bigint, amount decimal(18,2)",
    )
    original_count = DatabaseTable.count
    pending_duplicates = [df]

    def count_after_task_retry(table):
        if pending_duplicates:
            pending_duplicates.pop().write.jdbc(table.url, table.name, mode="append")
        return original_count(table)

    monkeypatch.setattr(DatabaseTable, "count", count_after_task_retry)
    table.replace(df)
    assert not pending_duplicates and collect_sorted_rows(
        table.read("id", lowest=10, highest=20)
    ) == collect_sorted_rows(df)


def test_failed_jdbc_export_preserves_existing_rows(spark):
    table = DatabaseTable(
        spark,
        default_url(spark),
        "kept_on_failure",
        {"createTableColumnTypes": "code VARCHAR(2)"},
    )
    table.replace(spark.sql("SELECT 1 AS id, 'ab' AS code"))
    with pytest.raises(Exception, match="truncation"):
        table.replace(spark.sql("SELECT 2 AS id, 'too long' AS code"))
    assert collect_sorted_rows(table.read("id", lowest=0, highest=9)) == [(1, "ab")]


def test_read_archive_merges_schemas_by_name_and_ignores_non_data_files(
    spark, tmp_path
):
    spark.sql("SELECT 1 AS id, 'a' AS early").write.parquet(
        str(tmp_path / "month=2021-01")
    )
    spark.sql("SELECT 2 AS id, 'b' AS late").write.parquet(
        str(tmp_path / "month=2021-02")
    )
    spark.sql("SELECT 'c' AS late, 'd' AS early, 3 AS id").write.orc(
        str(tmp_path / "month=2021-03")
    )
    for folder in (tmp_path, tmp_path / "month=2021-01"):
        (folder / "notes.txt").write_text("not data")
    assert collect_sorted_rows(
        read_archive(spark, str(tmp_path)), "id", "month", "early", "late"
    ) == [
        (1, "2021-01", "a", None),
        (2, "2021-02", None, "b"),
        (3, "2021-03", "d", "c"),
    ]
