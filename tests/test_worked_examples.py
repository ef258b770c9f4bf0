"""Test queries on small synthetic datasets with hand-calculated expected results.

The commission rate is 6% for products 1 and 4 (category 1) and 4% for products 2 and 3 (categories 2 and 3).
"""

from datetime import date, datetime
from decimal import Decimal

import pytest

from takerate.queries import all_queries
from tests.marketplace import BASIC_ORDERS, DAY, DIMENSIONS, write_tables
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the default dimension tables and the given tables."""
    return lambda name, tables: all_queries()[name](
        spark, write_tables(tmp_path, DIMENSIONS | tables)
    )


def amounts(text):
    return [Decimal(number) for number in text.split()]


def sales(*line_items):
    """Build order and item tables with one order per (day, partner, product, quantity, price) tuple."""
    orders, order_items = [], []
    for order, (day, partner, product, quantity, price) in enumerate(line_items, 1):
        orders.append((order, day, partner, 1, 1, str(quantity * Decimal(price))))
        order_items.append((order, product, str(quantity), str(price)))
    return {"pedido": orders, "item_pedido": order_items}


def build_basket_tables(*baskets):
    return {
        "item_pedido": [
            (order, product, "1", "1")
            for order, basket in enumerate(baskets)
            for product in basket
        ]
    }


def test_commission_share_deducts_bonus_and_is_null_for_zero_revenue(run):
    tables = sales(
        (DAY, 10, 1, 1, 150_000),
        (DAY, 10, 2, 1, 50_000),
        (DAY, 11, 1, 1, 50),
        (DAY, 11, 2, -1, 50),
    )
    expected = [
        (10, "2021-01", *amounts("200000 11000 10900"), 0.055, 0.0545),
        (11, "2021-01", *amounts("0 1 1"), None, None),
    ]
    assert_rows_equal(run("commission_share", tables), expected)


def test_commission_by_category_rolls_up_without_rounding(run):
    tables = sales(
        (DAY, 10, 1, 1, "0.25"), (DAY, 11, 2, 3, "0.25"), ("2021-02-01", 10, 1, 1, 1)
    )
    categories = [
        ("2021-01", 1, (1, *amounts("0.25 0.015"), 0.06)),
        ("2021-01", 2, (1, *amounts("0.75 0.03"), 0.04)),
        ("2021-02", 1, (1, *amounts("1 0.06"), 0.06)),
    ]
    expected = [
        *(
            ("subcategory", month, category, category, *metrics)
            for month, category, metrics in categories
        ),
        *(
            ("category", month, category, None, *metrics)
            for month, category, metrics in categories
        ),
        ("month", "2021-01", None, None, 2, *amounts("1 0.045"), 0.045),
        ("month", "2021-02", None, None, 1, *amounts("1 0.06"), 0.06),
        ("total", None, None, None, 3, *amounts("2 0.105"), 0.0525),
    ]
    assert_rows_equal(run("commission_by_category", tables), expected)


def test_partner_statement_reverses_bonus_after_refund(run):
    tables = sales(
        ("2021-01-09", 10, 1, -1, 50_000),
        (DAY, 10, 1, 2, 100_000),
        ("2021-02-01", 404, 2, 1, 100),
    )
    expected = [
        (
            10,
            2,
            "Loja Azul",
            "2021-01",
            date(2021, 1, 5),
            1,
            *amounts("12000 12000"),
            100,
        ),
        (10, 1, "Loja Azul", "2021-01", date(2021, 1, 9), 2, *amounts("-3000 9000"), 0),
        (404, 3, None, "2021-02", date(2021, 2, 1), 1, *amounts("4 4"), 0),
    ]
    assert_rows_equal(run("partner_statement", tables), expected)


def test_flat_rate_overcharges_multi_partner_orders(run):
    expected = [
        (10, "2021-01", Decimal("6"), 0, Decimal("2"), 0, Decimal("4")),
        (11, "2021-01", Decimal("3.6"), 0, Decimal("0.8"), 0, Decimal("2.8")),
    ]
    assert_rows_equal(run("commission_mode_gap", BASIC_ORDERS), expected)


def test_commission_change_decomposes_into_volume_price_gained_and_lost(run):
    january = [(DAY, 10, 1, 7, 10), (DAY, 10, 1, 1, "0.02"), (DAY, 10, 2, 1, 100)]
    february = [
        ("2021-02-01", 10, 1, 7, 20),
        ("2021-02-01", 10, 4, 1, 50),
        ("2021-02-01", 10, 2, -1, 50),
    ]
    expected = [
        ("2021-02", 1, *amounts("11.4 4.2012 -0.5252 4.724 3 0")),
        ("2021-02", 2, *amounts("-2 4 -6 0 0 0")),
        ("2021-03", 1, *amounts("0 11.4 0 0 0 -11.4")),
        ("2021-03", 2, *amounts("0 -2 0 0 0 2")),
        ("2021-04", 3, *amounts("1 0 0 0 1 0")),
    ]
    assert_rows_equal(
        run(
            "commission_change_drivers",
            sales(*january, *february, ("2021-04-01", 10, 3, 1, 25)),
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("last_day", "n_lost_at_six"), [("2021-03-03", 0), ("2021-03-31", 1)]
)
def test_churn_is_counted_only_after_next_month_ends(run, last_day, n_lost_at_six):
    tables = sales(
        (DAY, 10, 1, 1, 100),
        (DAY, 11, 2, 1, 100),
        ("2021-02-10", 10, 1, 1, 100),
        (last_day, 12, 1, 1, 100),
    )
    expected = [
        (4, 1, 1, 1.0),
        (6, 1 + n_lost_at_six, n_lost_at_six, n_lost_at_six / 2),
    ]
    assert_rows_equal(run("churn_by_commission_share", tables), expected)


def test_attribution_coverage_accounts_for_every_payment(run):
    expected = [
        ("2021-01", "charged", 3, Decimal(60), 0.6),
        ("2021-01", "tie", 2, Decimal(20), 0.4),
    ]
    assert_rows_equal(run("attribution_coverage", BASIC_ORDERS), expected)


def test_item_attributed_to_three_partners_has_two_duplicate_charges(run):
    tables = {
        "pedido": [(1, DAY, partner, 1, 1, "14") for partner in (10, 11, 12)],
        "item_pedido": [(1, 1, "2", "7")],
    }
    assert_rows_equal(
        run("double_attributed_items", tables), [(1, 1, 2, Decimal(7), 3, Decimal(28))]
    )


def test_revenue_cube_counts_multi_partner_order_once(run):
    orders = [
        (1, DAY, 10, 1, 1, "10"),
        (1, DAY, 11, 1, 1, "5"),
        (2, DAY, 10, 2, 404, "7"),
    ]
    gold = (Decimal(15), 1, 1)
    regular = (Decimal(7), 1, 1)
    total = (Decimal(22), 2, 2)
    cells = [
        ("SP", "gold", gold),
        ("SP", None, gold),
        (None, "gold", gold),
        (None, None, total),
    ]
    cells += [
        ("unknown", "regular", regular),
        ("unknown", None, regular),
        (None, "regular", regular),
    ]
    expected = [
        (state, month, tier, *metrics)
        for state, tier, metrics in cells
        for month in ("2021-01", None)
    ]
    assert_rows_equal(run("revenue_cube", {"pedido": orders}), expected)


def test_market_share_and_price_index_exclude_refunds(run):
    tables = sales(
        (DAY, 10, 1, 3, 10),
        ("2021-03-31", 11, 4, 1, 70),
        (DAY, 11, 1, -1, 10),
        ("2021-04-01", 10, 1, 1, 5),
    )
    expected = [
        (10, 1, "2021-Q1", Decimal(30), 2, 0.3, 0.4),
        (11, 1, "2021-Q1", Decimal(70), 2, 0.7, 2.8),
        (10, 1, "2021-Q2", Decimal(5), 1, 1.0, 1.0),
    ]
    assert_rows_equal(run("partner_market_share", tables), expected)


def test_order_value_drift_flags_only_large_distribution_shifts(run):
    min_prices = {"2021-01-05": 1, "2021-02-05": 4, "2021-03-05": 12}
    tables = sales(
        *(
            (day, 10, 1, 1, price + offset)
            for day, price in min_prices.items()
            for offset in range(10)
        )
    )
    assert_rows_equal(
        run("order_value_drift", tables),
        [("2021-02", 10, 10, 0.3, False), ("2021-03", 10, 10, 0.8, True)],
    )


def test_partner_triangles_can_span_multiple_orders(run):
    partner_groups = [(10, 11), (11, 12), (10, 12), (10, 12), (12, 13), (14,)]
    orders = [
        (order, None, partner, None, None, None)
        for order, group in enumerate(partner_groups)
        for partner in group
    ]
    expected = [
        (10, 2, 1, 1.0),
        (11, 2, 1, 1.0),
        (12, 3, 1, 1 / 3),
        (13, 1, 0, None),
        (14, 0, 0, None),
    ]
    assert_rows_equal(run("partner_triangles", {"pedido": orders}), expected)


def test_pagerank_on_path_graph_converges_towards_fixed_point(run):
    # Each iteration updates the middle vertex's score m to 0.15 + 0.85 * (3 - m), whose fixed point is 2.7 / 1.85.
    middle_score = 2.7 / 1.85 + (1 - 2.7 / 1.85) * 0.85**10
    expected = [
        (1, 1, (3 - middle_score) / 2),
        (2, 2, middle_score),
        (3, 1, (3 - middle_score) / 2),
    ]
    assert_rows_equal(
        run("product_pagerank", build_basket_tables((1, 2), (1, 2), (2, 3), (4,))),
        expected,
    )


def test_association_rules_require_min_support_and_confidence(run):
    tables = build_basket_tables(
        *[(1, 2, 2)] * 6, *[(1,)] * 4, *[(2,)] * 6, *[(3, 4)] * 4
    )
    assert_rows_equal(run("basket_rules", tables), [([1], 2, 6, 0.3, 0.6, 1.0)])


def test_purchase_sequences_require_min_support_and_strictly_increasing_dates(run):
    purchases = [
        (customer, day) for customer in range(5) for day in (DAY, "2021-01-09")
    ] + [(9, DAY)]
    tables = build_basket_tables(
        *((1, 3) if day == DAY else (2,) for _, day in purchases)
    )
    tables["pedido"] = [
        (order, day, 10, customer, 1, "1")
        for order, (customer, day) in enumerate(purchases)
    ]
    expected = [
        ([1], 6, 1.0),
        ([3], 6, 1.0),
        ([2], 5, 5 / 6),
        ([1, 2], 5, 5 / 6),
        ([3, 2], 5, 5 / 6),
    ]
    assert_rows_equal(run("purchase_sequences", tables), expected)


def test_purchase_is_enriched_with_latest_view_and_trailing_hour_error_count(run):
    def ts(hour):
        return datetime(2021, 1, 5, hour)

    user_events = [
        (1, 5, "view"),
        (3, 8, "view"),
        (2, 8, "view"),
        (4, 10, "error"),
        (5, 11, "error"),
        (6, 12, "purchase"),
    ]
    user_events += [(7, 12, "error"), (8, 13, "view")]
    events = [
        (event_id, ts(hour), 1, event_type, 0.0, None)
        for event_id, hour, event_type in user_events
    ]
    tables = {"events": [*events, (9, ts(12), 2, "purchase", 0.0, None)]}
    assert_rows_equal(
        run("purchase_last_view", tables),
        [(6, 1, ts(12), 2, ts(8), 2), (9, 2, ts(12), None, None, 0)],
    )


def test_catalog_report_counts_purchases_separately_per_partner(run):
    purchases = [
        (DAY, 10, 1),
        ("2021-01-06", 11, 1),
        ("2021-01-07", 10, 1),
        ("2021-01-14", 10, 1),
        ("2021-01-14", 10, 2),
    ]
    expected = [
        (10, 1, 1, 1, 2, 4.5, 4.5, 1, 1, 1.0, 1),
        (10, 2, 1, 0, 0, None, None, 0, 0, None, 0),
        (11, 1, 1, 0, 0, None, None, 1, 1, 1.0, 0),
    ]
    assert_rows_equal(
        run(
            "partner_catalog_report",
            sales(*((*purchase, 1, 10) for purchase in purchases)),
        ),
        expected,
    )
