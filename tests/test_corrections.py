"""Tests for applying corrections to stored tables: idempotency, out-of-order deliveries and failure recovery."""

import pytest

from takerate.plans.commission.category_rate import (
    REPORT_COLUMNS,
    compute_report,
    report_table,
)
from takerate.plans.commission.close import INPUT_TABLES, close_period, control_totals
from takerate.plans.corrections import reload, upsert
from takerate.plans.corrections.deliveries import parse_corrections
from takerate.plans.corrections.restatement import restate
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.quality.raw_zone import store_raw
from takerate.sources.metadata import SourceFile
from takerate.sources.tables import folder_tables, read_table
from takerate.sources.warehouse import Table
from takerate.statements import statement
from tests.marketplace import BASIC_ORDERS, BEFORE_DST_CHANGE
from tests.support import assert_matches_sql, list_parquet_files, collect_sorted_rows


@pytest.fixture
def corrected(spark, awkward_dir):
    return parse_corrections(read_table(spark, awkward_dir, "pedido_remessa"))


@pytest.fixture
def merged(spark, warehouse, awkward_dir):
    table = upsert.merged_table(warehouse)
    upsert.store_original(table, orders_clean(spark, awkward_dir))
    return table


def list_july_files(table):
    files = {name for name in list_parquet_files(table.path) if "=2021-07" in name}
    assert files
    return files


@pytest.mark.parametrize("deliveries", [(1, 2, 3, 3), (3, 2, 1, 1)])
def test_reload_is_idempotent_in_any_order_and_preserves_other_partitions(
    spark, warehouse, awkward_dir, corrected, deliveries
):
    table = reload.reloaded_table(warehouse)
    reload.store_original(table, orders_clean(spark, awkward_dir))
    july_files = list_july_files(table)
    for delivery in deliveries:
        reload.reload_days(table, corrected.filter(f"nr_remessa = {delivery}"))
    stored = table.read().selectExpr("partition", "* EXCEPT (partition)")
    assert_matches_sql(stored, statement("order_partition_reload"), awkward_dir)
    assert list_july_files(table) == july_files


def test_upsert_is_idempotent_and_order_independent(merged, awkward_dir, corrected):
    july_files = list_july_files(merged)
    for delivery in (3, 1, 2, 1):
        upsert.merge_corrections(merged, corrected.filter(f"nr_remessa = {delivery}"))
    assert_matches_sql(
        upsert.with_merge_action(merged.read()),
        statement("order_corrections_upsert"),
        awkward_dir,
    )
    assert list_july_files(merged) == july_files
    assert not {"2021-01-06", "2021-04-01"} & set(merged.partitions())


def test_upsert_recovers_from_partial_partition_overwrite(
    merged, awkward_dir, corrected, monkeypatch
):
    replace_partitions = Table.replace_partitions

    def fail_after_partial_write(table, rows, covers):
        replace_partitions(table, rows.limit(1), covers)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "replace_partitions", fail_after_partial_write)
        upsert.merge_corrections(merged, corrected)
    upsert.merge_corrections(merged, corrected)
    assert_matches_sql(
        upsert.with_merge_action(merged.read()),
        statement("order_corrections_upsert"),
        awkward_dir,
    )


def test_restated_report_matches_full_rebuild(spark, warehouse, awkward_dir, corrected):
    tables = folder_tables(spark, awkward_dir)
    report = report_table(warehouse)
    book = OrderBook.of(tables)
    report.replace(compute_report(book, tables))
    july_files = list_july_files(report)

    changes = restate(warehouse, tables, corrected)

    assert not changes.filter("new_commission IS NULL").isEmpty()
    rebuilt_book = OrderBook(
        reload.order_partition_reload(spark, awkward_dir), book.items, book.hot_orders
    )
    assert collect_sorted_rows(report.read(), *REPORT_COLUMNS) == collect_sorted_rows(
        compute_report(rebuilt_book, tables)
    )
    assert list_july_files(report) == july_files


def test_reverting_a_correction_restores_original_report(
    spark, warehouse, source, basic_dir
):
    tables = folder_tables(spark, basic_dir)
    report = report_table(warehouse)
    report.replace(compute_report(OrderBook.of(tables), tables))
    original = collect_sorted_rows(report.read())
    records = [
        (1, BASIC_ORDERS["pedido"][0]),
        *((2, row) for row in BASIC_ORDERS["pedido"]),
    ]
    lines = [
        (n, delivery, BEFORE_DST_CHANGE, "file.csv", n, "|".join(map(str, row)))
        for n, (delivery, row) in enumerate(records, 1)
    ]
    corrections = parse_corrections(source("pedido_remessa", lines))

    restate(warehouse, tables, corrections.filter("nr_remessa = 1"))
    assert collect_sorted_rows(report.read()) != original
    restate(warehouse, tables, corrections)
    assert collect_sorted_rows(report.read()) == original


def test_restated_control_totals_match_close_with_corrections(
    spark, warehouse, awkward_dir, corrected
):
    tables = folder_tables(spark, awkward_dir)
    for name in INPUT_TABLES:
        store_raw(warehouse, SourceFile(name), tables[name])
    close_period(warehouse)
    original_totals = collect_sorted_rows(control_totals(warehouse))

    restate(warehouse, tables, corrected)

    restated_totals = collect_sorted_rows(control_totals(warehouse))
    assert (
        restated_totals != original_totals
        and control_totals(warehouse)
        .filter("NOT order_commission - bonus <=> payable")
        .isEmpty()
    )
    close_period(warehouse, first_stage="report")
    assert collect_sorted_rows(control_totals(warehouse)) == restated_totals
    close_period(warehouse, corrected=corrected)
    assert collect_sorted_rows(control_totals(warehouse)) == restated_totals
