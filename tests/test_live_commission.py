"""Tests that the live commission report processes each micro-batch of orders in a single pass."""

import pytest
from pyspark.sql import DataFrameWriter

from takerate.plans.commission.category_rate import commission_per_order
from takerate.plans.orders import dimensions
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.cleaning import ORDER_KEY, get_latest_orders, parse_orders
from takerate.session import setting
from takerate.sources.tables import folder_tables
from takerate.streaming.orders import LiveCommission, live_report_table
from tests.support import assert_rows_equal, get_physical_plan, collect_sorted_rows


def test_micro_batch_shuffles_orders_and_items_once_each(
    spark, warehouse, basic_dir, tmp_path, monkeypatch
):
    plans = []

    def capture_plans(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(get_physical_plan(writer._df))
            write(writer, *args, **kwargs)

        return wrapper

    for method in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter, method, capture_plans(getattr(DataFrameWriter, method))
        )
    tables = folder_tables(spark, basic_dir)
    job = LiveCommission(spark, str(tmp_path), tables, live_report_table(warehouse))
    job.absorb(parse_orders(tables["pedido"]), 0)
    (attribution_plan,) = (plan for plan in plans if "line_commission" in plan)
    assert attribution_plan.count("Exchange hashpartitioning(id_pedido") == 2
    assert collect_sorted_rows(job.result(), "id_parceiro") == [(10,), (11,)]


@pytest.mark.parametrize("hot_key_rows", ["2000", "4"])
def test_payment_commission_matches_aggregated_sales_lines(
    spark, awkward_dir, hot_key_rows
):
    tables = folder_tables(spark, awkward_dir)
    book = OrderBook.of(tables)
    order_commissions = commission_per_order(
        dimensions.build_sales_lines(book, tables)
    ).drop("partition")
    expected = get_latest_orders(book.orders).join(
        order_commissions, list(ORDER_KEY), "left"
    )
    with setting(spark, "spark.takerate.hotKeyRows", hot_key_rows):
        actual = dimensions.payments_with_commission(OrderBook.of(tables), tables)
    assert_rows_equal(actual, collect_sorted_rows(expected, *actual.columns))
