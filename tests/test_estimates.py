"""Tests that compare approximate aggregates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from takerate.plans.orders.cleaning import orders_clean
from takerate.plans.statistics import estimates
from takerate.statements import statement
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_customers_are_within_ten_percent(spark, data_dir):
    _, exact = run_sql(
        "SELECT id_parceiro, strftime(dt_pedido, '%Y-%m'), count(*), count(DISTINCT id_cliente) "
        f"FROM ({statement('orders_typed')}) GROUP BY CUBE (1, 2)",
        data_dir,
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            estimates.approx_distinct_customers(spark, data_dir)
        )
    }
    assert estimated == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.1)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    sql = f"SELECT id_filial, list_sort(list(vr_total_pago)) FROM ({statement('orders_typed')}) GROUP BY 1"
    amounts = dict(run_sql(sql, data_dir)[1])
    estimated = collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, data_dir)
    )
    assert len(estimated) == 5 * len(amounts)
    for branch, percentile, n, amount in estimated:
        min_rank = bisect_left(amounts[branch], amount) + 1
        max_rank = bisect_right(amounts[branch], amount)
        assert n == len(amounts[branch]) and min_rank <= max_rank
        assert (
            min_rank - (0.001 * n + 1)
            <= percentile / 100 * n
            <= max_rank + (0.001 * n + 1)
        )


def test_frequent_products_include_all_heavy_hitters_and_exclude_rare_products(
    spark, data_dir
):
    sql = "SELECT id_produto, count(*) FROM item_pedido WHERE id_produto NOTNULL GROUP BY 1"
    counts = dict(run_sql(sql, data_dir)[1])
    total = sum(counts.values())
    reported = collect_sorted_rows(estimates.frequent_products(spark, data_dir))
    assert {product for product, n in counts.items() if n > total / 100} <= {
        row[0] for row in reported
    }
    for product, estimate, n_total in reported:
        assert (
            n_total == total
            and counts[product] >= total / 200
            and abs(estimate - counts[product]) <= total / 400
        )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    items = spark.range(300_000).select(
        F.when(F.col("id") % 90 == 0, -1).otherwise(F.col("id")).alias("id_produto")
    )
    assert collect_sorted_rows(estimates.heavy_hitters(items)) == [
        (-1, pytest.approx(3334, abs=750), 300_000)
    ]


def test_each_stratum_is_sampled_at_its_rate(spark, data_dir):
    sql = f"SELECT id_pedido, least(count(*), 3), sum(vr_total_pago) FROM ({statement('orders_clean')}) GROUP BY 1"
    orders = run_sql(sql, data_dir)[1]
    sample = collect_sorted_rows(estimates.stratified_order_sample(spark, data_dir))
    assert len(set(sample)) == len(sample) and set(sample) <= set(orders)
    sizes = Counter(row[1] for row in orders)
    sample_sizes = Counter(row[1] for row in sample)
    for stratum, rate in enumerate(estimates.SAMPLE_RATES, 1):
        assert (
            abs(sample_sizes[stratum] - sizes[stratum] * rate)
            <= 5 * math.sqrt(sizes[stratum] * rate * (1 - rate)) + 1
        )


def test_sample_depends_on_seed_but_not_row_order(spark, small_dir):
    orders = orders_clean(spark, small_dir)
    sample = collect_sorted_rows(estimates.sample_orders(orders, seed=5))
    assert (
        collect_sorted_rows(
            estimates.sample_orders(
                orders.orderBy(F.desc("vr_total_pago")).repartition(3), seed=5
            )
        )
        == sample
    )
    assert collect_sorted_rows(estimates.sample_orders(orders, seed=6)) != sample
