"""Tests for business metrics, using hand-calculated values."""

from datetime import date
from decimal import Decimal

import pytest

from takerate.plans.metrics import customers, partners, revenue
from takerate.plans.orders.cleaning import get_latest_orders, parse_orders
from tests.support import assert_rows_equal, collect_sorted_rows


@pytest.fixture
def sales(source):
    """Return a factory that builds deduplicated orders from (day, partner, customer, amount) tuples."""

    def build_orders(*rows):
        pedido = [
            (order_id, *row[:3], 1, str(row[3])) for order_id, row in enumerate(rows)
        ]
        return get_latest_orders(parse_orders(source("pedido", pedido)))

    return build_orders


def test_customer_cohorts_are_assigned_per_partner(sales):
    orders = sales(
        ("2020-12-31", 1, 7, 5),
        ("2020-12-01", 1, 8, 5),
        ("2021-02-01", 1, 7, 5),
        ("2021-02-02", 2, 7, 5),
    )
    expected = [
        (1, "2020-12", 0, 2, 2, 1.0),
        (1, "2020-12", 2, 1, 2, 0.5),
        (2, "2021-02", 0, 1, 1, 1.0),
    ]
    assert_rows_equal(customers.cohort_retention(orders), expected)


def test_repurchase_gaps_ignore_same_day_orders(sales):
    orders = sales(
        *((f"2021-01-{day:02d}", 1, 7, 5) for day in (1, 1, 3, 13)),
        ("2021-01-20", 1, 8, 5),
    )
    assert_rows_equal(customers.repurchase_gaps(orders), [(1, 1, 2, 6.0, 6.0, 9.2)])


def test_customer_with_any_gold_record_counts_once_as_gold(sales, source):
    cliente = source(
        "cliente", [(7, "", "1"), (7, "", "1"), (7, "", "0"), (8, "", " 1")]
    )
    orders = sales(
        *(("2021-01-05", 1, customer, 5) for customer in (7, 7, 8, 404)),
        ("2021-02-05", 1, 7, 5),
    )
    assert_rows_equal(
        customers.gold_share_of_acquisitions(orders, cliente),
        [(1, "2021-01", 3, 1, 1 / 3)],
    )


def test_rfm_scores_assign_remainder_to_first_quintiles(sales):
    orders = sales(
        *(("2021-01-05", 1, customer, 100 - customer) for customer in range(7))
    )
    scores = collect_sorted_rows(
        customers.rfm_scores(orders), "id_cliente", "recency_score", "spending_score"
    )
    _, recency_scores, spending_scores = zip(*scores)
    assert recency_scores == (1, 1, 2, 2, 3, 4, 5) and spending_scores == (
        5,
        4,
        3,
        2,
        2,
        1,
        1,
    )


def test_sale_on_last_day_of_short_cutoff_month_keeps_partner_active(sales, source):
    orders = sales(
        ("2021-05-31", 1, 7, 5), ("2021-02-28", 2, 7, 5), ("2021-02-27", 3, 7, 5)
    )
    parceiro = source("parceiro", [(partner_id, None) for partner_id in (1, 2, 3, 4)])
    assert_rows_equal(
        partners.find_inactive(orders, parceiro),
        [(3, None, date(2021, 2, 27), 93), (4, None, None, None)],
    )
    assert collect_sorted_rows(
        partners.find_inactive(orders, parceiro, months=0, days=93), "id_parceiro"
    ) == [(4,)]


def test_empty_month_churns_all_partners_and_next_churn_rate_is_null(sales):
    orders = sales(
        ("2021-01-05", 1, 7, 5), ("2021-03-05", 1, 7, 5), ("2021-03-05", 2, 7, 5)
    )
    expected = [
        ("2021-01", 1, 1, 0, 0, 0, None),
        ("2021-02", 0, 0, 0, 0, 1, 1.0),
        ("2021-03", 2, 1, 0, 1, 0, None),
    ]
    assert_rows_equal(partners.churn(orders), expected)


def test_same_inactivity_flags_daily_seller_but_not_monthly_seller(sales):
    daily = [(f"2021-05-0{day}", 1, 7, 5) for day in range(1, 6)]
    monthly = [(f"2021-0{month}-05", 2, 7, 5) for month in range(1, 6)]
    inactive = partners.find_unusually_inactive(
        sales(*daily, *monthly, ("2021-05-25", 3, 7, 5))
    )
    assert_rows_equal(inactive, [(1, 5, date(2021, 5, 5), 20, 1.0)])


def test_tied_partners_share_their_rank_and_level(sales):
    ranking = partners.rank_by_revenue(
        sales(("2021-01-05", 1, 7, 9), ("2021-01-05", 2, 7, 9), ("2021-01-05", 3, 7, 1))
    )
    ranks = ranking.select(
        "id_parceiro", "revenue_rank", "revenue_level", "top_fraction"
    )
    assert_rows_equal(ranks, [(1, 1, 1, 2 / 3), (2, 1, 1, 2 / 3), (3, 3, 2, 1.0)])


def test_value_bands_include_lower_bound_and_require_ascending_bounds(sales):
    orders = sales(("2021-01-05", 1, 7, -1), ("2021-01-05", 1, 7, 50))
    bands = revenue.value_bands(orders, [0, 50]).select(
        "band", "revenue", "cumulative_share"
    )
    assert_rows_equal(
        bands,
        [
            (0, Decimal("-1.00"), 0.5),
            (1, Decimal("0.00"), 0.5),
            (2, Decimal("50.00"), 1.0),
        ],
    )
    with pytest.raises(ValueError, match="ascend"):
        revenue.value_bands(orders, [50, 50])
