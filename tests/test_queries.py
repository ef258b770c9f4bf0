"""Compare every query with its reference SQL on generated, edge-case and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from takerate.operators.hot_keys import HOT_KEY_SETTING
from takerate.queries import all_queries
from takerate.statements import has_statement, statement
from tests.conftest import generated_data_dir
from tests.support import assert_matches_sql

QUERIES = all_queries()

# These queries handle hot keys separately. They also run with a five-row hot-key threshold and auto-broadcast disabled.
SKEW_HANDLING_QUERIES = (
    "item_attribution",
    "multi_partner_orders",
    "untrackable_orders",
    "unattributed_orders",
    "multi_item_attribution",
    "order_value_reconciliation",
    "flat_rate_orders",
    "commission_mode_gap",
    "commission_restatement",
    "category_quarter_pivot",
    "product_repurchase_time",
    "partner_catalog_report",
    "order_key_collisions",
    "bucketed_order_store",
    "copurchase_edges",
    "near_duplicate_products",
    "product_pagerank",
    "product_shortest_paths",
)
SKEW_CONF = {HOT_KEY_SETTING: "5", "spark.sql.autoBroadcastJoinThreshold": "-1"}

CASES = [
    *((name, dataset) for dataset in ("awkward", "empty") for name in QUERIES),
    *((name, "generated") for name in QUERIES if has_statement(name)),
    *((name, "crowded") for name in SKEW_HANDLING_QUERIES),
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Run the selected cases concurrently, since a single small query leaves most cores idle."""
    data_dirs = {"awkward": awkward_dir, "crowded": awkward_dir, "empty": empty_dir}

    def check_query(name, tables):
        session = spark.newSession()
        data_dir = data_dirs.get(tables) or generated_data_dir("sf0.001")
        for key, value in SKEW_CONF.items() if tables == "crowded" else ():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        if has_statement(name):
            assert_matches_sql(result_df, statement(name), data_dir)
        else:
            assert bool(result_df.collect()) == (tables != "empty")

    selected = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["name"], case["tables"]): pool.submit(check_query, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows(comparisons, name, tables):
    comparisons[name, tables].result()
