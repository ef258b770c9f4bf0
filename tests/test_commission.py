"""Tests for the commission rules, using hand-calculated values, and for the monthly close."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from takerate.functions.money import bonus, line_commission, signed_bonus
from takerate.operators.checks import ValidationError
from takerate.plans.commission import category_rate, flat_rate, strategy
from takerate.plans.commission.close import close_period
from takerate.plans.commission.period import Period
from takerate.plans.orders.attribution import item_attribution, order_match_probe
from takerate.plans.orders.book import OrderBook
from takerate.plans.orders.dimensions import build_sales_lines
from takerate.sources.tables import folder_tables
from tests.marketplace import BASIC_ORDERS, DAY
from tests.support import (
    assert_rows_equal,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
)

FEBRUARY_ORDER = (4, "2021-02-03", 12, 1, 1, "50")
ITEMS = [*BASIC_ORDERS["item_pedido"], (4, 1, "1", "50")]


@pytest.fixture
def tables(spark, basic_dir, source):
    return lambda **overrides: {
        **folder_tables(spark, basic_dir),
        **{name: source(name, overrides[name]) for name in overrides},
    }


def close(warehouse, tables, period):
    category_rate.store_orders(warehouse, tables, period)
    category_rate.store_commission(warehouse, tables, period)
    category_rate.store_report(warehouse, period)
    report = category_rate.report_table(warehouse).read()
    return collect_sorted_rows(
        report, "id_parceiro", category_rate.MONTH, category_rate.COMMISSION
    )


def test_items_are_attributed_to_partner_with_matching_payment(spark, basic_dir):
    attributed = collect_sorted_rows(
        item_attribution(spark, basic_dir), "id_pedido", "id_parceiro", "id_produto"
    )
    assert attributed == [(1, 10, 1), (1, 10, 2), (2, 10, 1), (2, 11, 3)]


def test_category_rate_and_flat_rate_commissions_differ(spark, basic_dir):
    assert_rows_equal(
        category_rate.monthly_commission_documented(spark, basic_dir),
        [
            (10, "2021-01", Decimal("2.00"), 0, Decimal("2.00")),
            (11, "2021-01", Decimal("0.80"), 0, Decimal("0.80")),
        ],
    )
    flat_report = flat_rate.flat_rate_report(spark, basic_dir)
    assert_rows_equal(
        flat_report, [(10, "2021-1", 6.0, 0, 6.0), (11, "2021-1", 3.6, 0, 3.6)]
    )


def test_bonus_is_monthly_for_category_rate_and_daily_for_flat_rate(tables):
    two_day_tables = tables(
        pedido=[(1, DAY, 10, 1, 1, "100000"), (2, "2021-01-06", 10, 1, 1, "100000")],
        item_pedido=[(1, 1, "1", "100000"), (2, 1, "1", "100000")],
    )
    monthly = category_rate.compute_report(OrderBook.of(two_day_tables), two_day_tables)
    assert_rows_equal(
        monthly, [(10, "2021-01", Decimal("12000.00"), 100, Decimal("11900.00"))]
    )
    daily = flat_rate.daily_report(
        flat_rate.flat_commission(flat_rate.cross_match(two_day_tables))
    )
    assert_rows_equal(daily, [(10, "2021-1", 6000.0, 0, 6000.0)] * 2)


@pytest.mark.parametrize(
    ("commission", "earned", "signed"),
    [
        ("9999.99", 0, 0),
        ("10000.00", 100, 100),
        ("29999.99", 200, 200),
        ("-0.01", 0, -100),
        ("-10000.00", 0, -100),
    ],
)
def test_bonus_counts_only_full_steps(spark, commission, earned, signed):
    amount = F.lit(Decimal(commission))
    assert tuple(
        spark.range(1).select(bonus(amount), signed_bonus(amount)).first()
    ) == (earned, signed)


@pytest.mark.parametrize(
    ("total", "expected"),
    [("0.10", "0.0026"), ("-0.10", "-0.0026"), ("0.01", "0.0003")],
)
def test_line_commission_rounds_half_away_from_zero(spark, total, expected):
    commission = line_commission(F.lit(Decimal(total)), F.lit(Decimal("2.55")))
    assert spark.range(1).select(commission).first()[0] == Decimal(expected)


def test_scenario_rate_depends_only_on_previous_calendar_month(tables):
    sales = tables(
        pedido=[(month, f"2021-0{month}-05", 10, 1, 1, "100") for month in (1, 2, 4)],
        item_pedido=[(month, 1, "1", "100") for month in (1, 2, 4)],
    )
    scenario = strategy.performance_rate_scenario(
        build_sales_lines(OrderBook.of(sales), sales), tiers={100: 2.5, 0: 7}
    )
    changes = collect_sorted_rows(scenario, "month", "payable_change")
    assert changes == [
        ("2021-01", Decimal("1.00")),
        ("2021-02", Decimal("-3.50")),
        ("2021-04", Decimal("1.00")),
    ]


def test_concentration_excludes_non_positive_payables(spark):
    payables = [("2021-01", Decimal(amount)) for amount in (80, 10, 10, 0, -50)]
    report = spark.createDataFrame(
        payables, f"{category_rate.MONTH} string, {category_rate.PAYABLE} decimal(18,2)"
    )
    assert_rows_equal(
        strategy.concentration(report),
        [("2021-01", 3, Decimal("100.00"), 0.8, 1, 0.66, 1.4 / 3)],
    )


def test_probe_pushes_down_order_filter_and_returns_ambiguous_matches(spark, basic_dir):
    probe = order_match_probe(spark, basic_dir, order_id=3)
    assert collect_sorted_rows(probe, "order_unique_id") == [
        ("3110",),
        ("3111",),
        ("3410",),
        ("3411",),
    ]
    assert all(
        "EqualTo(id_pedido,3)" in line
        for line in get_physical_plan(probe).splitlines()
        if "FileScan" in line
    )
    assert order_match_probe(spark, basic_dir, order_id=1).isEmpty()


def test_duplicate_ids_fail_validation_before_orders_are_written(warehouse, tables):
    tables_with_duplicate_branch = tables(filial=[(1, "Centro", 1), (1, "Centro", 2)])
    for rate_module in (category_rate, flat_rate):
        with pytest.raises(ValidationError, match="order_unique_id"):
            rate_module.store_orders(warehouse, tables_with_duplicate_branch)
        assert not rate_module.orders_table(warehouse).exists()


def test_rerunning_close_overwrites_only_target_month(warehouse, tables):
    before = close(
        warehouse,
        tables(pedido=[*BASIC_ORDERS["pedido"], FEBRUARY_ORDER], item_pedido=ITEMS),
        Period(),
    )
    assert before[2] == (12, "2021-02", Decimal("3.00"))
    january_files = {
        name for name in list_parquet_files(warehouse.location) if "=2021-01" in name
    }

    assert close(warehouse, tables(pedido=[]), Period.month("2021-02")) == before[:2]
    assert list_parquet_files(warehouse.location) == january_files


def test_close_attributes_orders_that_span_months(warehouse, tables):
    cross_month_tables = tables(
        pedido=[(2, "2021-01-31", 10, 1, 1, "10"), (2, "2021-02-01", 11, 1, 1, "20")]
    )
    assert close(warehouse, cross_month_tables, Period.month("2021-02")) == [
        (11, "2021-02", Decimal("0.80"))
    ]


@pytest.mark.parametrize(
    ("failures", "expected"),
    [
        (1, ["orders", "commission", "commission", "report"]),
        (2, ["orders", "commission", "commission", "stopped"]),
    ],
)
def test_close_retries_failed_stage_once_before_aborting(
    warehouse, monkeypatch, failures, expected
):
    calls = []

    def make_stage_stub(name):
        def run(*_):
            calls.append(name)
            if name == "commission" and calls.count(name) <= failures:
                raise OSError("lost the file system")

        return run

    for name in ("orders", "commission", "report"):
        monkeypatch.setattr(category_rate, f"store_{name}", make_stage_stub(name))
    try:
        close_period(warehouse, retry_delay_seconds=0)
    except OSError:
        calls.append("stopped")
    assert calls == expected


def test_period_bounds_and_format_validation():
    assert Period.before("2024-01").last == "2023-12"
    assert "2024-02-29" in Period.month("2024-02") and "2024-02" not in Period.before(
        "2024-02"
    )
    with pytest.raises(ValueError, match="yyyy-MM"):
        Period.month("2024-2")
