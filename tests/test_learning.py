"""Tests that validate ML models against holdout data, synthetic patterns and reference calculations."""

import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from takerate.plans.learning import churn, customers, listings, partners
from takerate.plans.orders.cleaning import orders_clean
from takerate.sources.tables import folder_tables, read_table
from takerate.statements import statement
from tests.marketplace import DAY, DIMENSIONS, write_tables
from tests.support import assert_rows_equal, collect_sorted_rows, run_sql


@pytest.fixture
def tables(spark, medium_dir):
    return folder_tables(spark, medium_dir)


@pytest.fixture
def themed_products(source):
    """Return products described with one of three vocabularies each; a term's first letter identifies its topic."""
    rng = random.Random(1)
    texts = [
        " ".join(f"{'xyz'[i % 3]}{term}" for term in rng.sample(range(12), 7))
        for i in range(900)
    ]
    return source(
        "produto",
        [(i, text, 1) for i, text in enumerate([*texts, None, "", "unheard"])],
    )


def area_under_roc(scored):
    positives, negatives = (
        np.array([score for label, score in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives[None]).mean() + 1) / 2


def compute_best_split_cost(points, n_starts=200):
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_starts):
        centroids = rng.choice(np.unique(points, axis=0), 2, replace=False)
        for _ in range(30):
            sq_distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            centroids = np.array(
                [
                    points[sq_distances.argmin(axis=1) == cluster].mean(axis=0)
                    for cluster in (0, 1)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["awkward_dir", "small_dir", "medium_dir"])
def test_segmentation_converges_to_near_optimal_clusters(spark, request, folder):
    features = partners.partner_features(spark, request.getfixturevalue(folder))
    result = partners.segment(features)
    segmented = features.join(result.rows, "id_parceiro")
    matrix = np.array(
        collect_sorted_rows(
            segmented, "segment", "squared_distance", *partners.FEATURES
        )
    )
    segments = matrix[:, 0].astype(int)
    points = matrix[:, 2:]
    sq_distances = np.stack(
        [
            ((points - points[segments == cluster].mean(axis=0)) ** 2).sum(axis=1)
            for cluster in (0, 1)
        ]
    )
    assert matrix[:, 1] == pytest.approx(segments.choose(sq_distances))
    assert (sq_distances.argmin(axis=0) == segments).mean() >= 0.99
    assert matrix[:, 1].sum() <= 1.15 * compute_best_split_cost(points)
    assert len(result.report["centres"]) == 2 and 0 < result.report["silhouette"] <= 1


def test_partners_with_identical_features_form_one_segment(spark, basic_dir):
    features = partners.scaled_features(
        orders_clean(spark, basic_dir).filter("id_pedido = 3")
    )
    assert_rows_equal(partners.segment(features).rows, [(10, 0, 0.0), (11, 0, 0.0)])


def test_churn_model_meets_auc_threshold_on_holdout_month(spark, medium_dir):
    predictions = churn.partner_churn_model(spark, medium_dir)
    assert (
        area_under_roc(collect_sorted_rows(predictions, "churned", "probability"))
        >= 0.65
    )
    months = collect_sorted_rows(
        predictions.groupBy("month").agg(F.count("churned") > 0)
    )
    assert [has_labels for _, has_labels in months] == [True, False]


def test_churn_labels_ignore_incomplete_month(spark, small_dir):
    orders = orders_clean(spark, small_dir)
    cutoff_dates = ("2024-06-03", "2024-05-31")
    partial, complete = (
        churn.predict_churn(orders.filter(f"partition <= '{day}'")).rows
        for day in cutoff_dates
    )
    assert collect_sorted_rows(
        partial.groupBy("month").agg(F.count("churned") > 0)
    ) == [("2024-04", True), ("2024-05", False)]
    assert_rows_equal(partial, collect_sorted_rows(complete))


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_return_time_model_maximizes_likelihood(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    _, observed = run_sql(
        f"""
        WITH days AS (
            SELECT id_cliente, "partition" AS day, sum(vr_total_pago) AS spent, max("partition") OVER () AS today
            FROM ({statement("orders_clean")}) GROUP BY 1, 2
        )
        SELECT id_cliente, id_cliente IN ({statement("gold_customers")}),
               coalesce(list_sort(list(day))[2], max(today)) - min(day), count(*) > 1,
               ln(1 + greatest(arg_min(spent, day), 0))
        FROM days GROUP BY 1 HAVING min(day) < max(today)
        """,
        data_dir,
    )
    result = customers.predict_return_time(
        orders_clean(spark, data_dir), read_table(spark, data_dir, "cliente")
    )
    _, is_gold, days, returned, log_spend = np.array(observed, dtype=float).T
    design_matrix = np.column_stack([is_gold, log_spend, np.ones_like(is_gold)])
    scale = result.report["scale"]
    location = design_matrix @ [
        *result.report["coefficients"],
        result.report["intercept"],
    ]
    residual = (np.log(days) - location) / scale
    martingale_residual = returned - np.exp(residual)
    gradient = [
        *(design_matrix.T @ martingale_residual),
        (returned + martingale_residual * residual).sum(),
    ]
    assert np.abs(gradient).max() / len(days) < 1e-5
    quantiles = np.exp(location)[:, None] * (-np.log([0.7, 0.4])) ** scale
    assert_rows_equal(
        result.rows,
        [(*row[:4], *fitted) for row, fitted in zip(observed, quantiles.tolist())],
    )


@pytest.mark.parametrize("n_products", [1, 12])
def test_grid_search_tries_all_smoothing_values_on_tiny_catalog(
    source, monkeypatch, n_products
):
    original_fit = listings._fit_category_model
    tried = []
    monkeypatch.setattr(
        listings,
        "_fit_category_model",
        lambda df, smoothing: tried.append(smoothing) or original_fit(df, smoothing),
    )
    produto = source(
        "produto", [(10 * i, f"item {i % 2}", 1 + i % 2) for i in range(n_products)]
    )
    subcategoria = source("subcategoria", DIMENSIONS["subcategoria"])
    listings.classify_categories({"produto": produto, "subcategoria": subcategoria})
    assert sorted(tried[:-1]) == sorted(listings.SMOOTHING_CHOICES)


def test_uncategorised_product_commission_uses_predicted_category_rate(spark, tmp_path):
    catalog = [
        (1, "mesa madeira", 1),
        (2, "cabo usb", 2),
        (3, "mesa redonda", None),
        (4, "cabo curto", 404),
    ]
    unknown_branch = 404
    sales = {
        "pedido": [(1, DAY, 10, 1, 1, "1"), (2, DAY, 10, 1, unknown_branch, "1")],
        "item_pedido": [
            (order, product, "2", "50") for order in (1, 2) for product in (1, 3, 4, 99)
        ],
    }
    data_dir = write_tables(tmp_path, DIMENSIONS | sales | {"produto": catalog})
    expected = [
        (3, 1, 1, Decimal("100.00"), Decimal("6.00")),
        (4, 2, 1, Decimal("100.00"), Decimal("4.00")),
    ]
    assert_rows_equal(
        listings.uncategorised_product_commission(spark, data_dir), expected
    )
