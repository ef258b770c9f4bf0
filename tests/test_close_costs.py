"""Test that the monthly close avoids unnecessary scans, shuffles and per-row work."""

import pytest
from pyspark.sql import DataFrameWriter

from takerate.operators.checks import TableCheck, Unique, validate
from takerate.operators.hot_keys import HOT_KEY_SETTING
from takerate.operators.selection import KeySelection
from takerate.plans.commission import category_rate, close
from takerate.plans.commission.period import Period
from takerate.plans.quality.raw_zone import store_raw
from takerate.session import setting
from takerate.sources.metadata import read_metadata
from takerate.sources.tables import folder_tables, raw_zone_tables
from tests.marketplace import DAY
from tests.support import get_physical_plan, collect_sorted_rows, collect_stage_metrics


def count_input_records(spark, action):
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def test_small_gaps_do_not_split_key_range(frame):
    selection = KeySelection.of(
        "key", frame(zip([*range(0, 30_000, 3), 1_000_000]), "key bigint")
    )
    assert selection.bands == [(0, 29_997), (1_000_000, 1_000_000)]


def test_close_avoids_item_map_and_subcategory_shuffles(
    spark, warehouse, basic_dir, monkeypatch
):
    for name in close.INPUT_TABLES:
        store_raw(
            warehouse, read_metadata()[name], folder_tables(spark, basic_dir)[name]
        )
    plans = []
    original_insert = DataFrameWriter.insertInto

    def capture_plan_and_insert(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", capture_plan_and_insert)
    close.close_period(warehouse, last_stage="commission", retry_delay_seconds=0)
    orders_plan, commission_plan = plans
    post_shuffle_plan, pre_shuffle_plan = orders_plan.split(
        "Exchange hashpartitioning(partition"
    )
    assert (
        "order_partner_items" in post_shuffle_plan
        and "order_partner_items" not in pre_shuffle_plan
    )
    assert "order_unique_id" not in pre_shuffle_plan
    assert "Exchange hashpartitioning(id_subcategoria" not in commission_plan


@pytest.mark.parametrize(
    ("orders", "expected"),
    [
        ([("2021-01-05", "10"), ("2021-03-01", "10"), ("NaN", "10")], "2021-03"),
        ([("2021-01-05", "10"), ("2021-03-01", "n/d")], "2021-01"),
        ([("NaN", "10")], None),
    ],
)
def test_latest_month_ignores_invalid_orders(warehouse, source, orders, expected):
    orders_df = source(
        "pedido",
        [
            (order_id, day, 10, 1, 1, amount)
            for order_id, (day, amount) in enumerate(orders)
        ],
    )
    store_raw(warehouse, read_metadata()["pedido"], orders_df)
    assert close.latest_month(warehouse) == expected


def test_close_scans_raw_line_items_once(spark, warehouse, basic_dir, source):
    n_items = 5000
    items_df = source(
        "item_pedido", [(order_id, 1, "1", "10") for order_id in range(n_items)]
    )
    store_raw(warehouse, read_metadata()["item_pedido"], items_df)
    tables = {
        **folder_tables(spark, basic_dir),
        "item_pedido": raw_zone_tables(warehouse)["item_pedido"],
    }
    n_read = count_input_records(
        spark,
        lambda: category_rate.store_orders(warehouse, tables, Period.month("2021-01")),
    )
    assert n_items <= n_read < 2 * n_items


@pytest.mark.parametrize("hot_key_rows", ["2000", "5"])
def test_close_drops_duplicate_and_invalid_line_items(
    spark, warehouse, basic_dir, source, hot_key_rows
):
    # The malformed values are synthetic test data.
    orders = [(1, DAY, 10, 1, 1, "10")] * 2 + [
        (None, DAY, 11, 1, 1, "10"),
        (2, "2021-02-01", 12, 1, 1, "10"),
    ]
    orders += [(3, DAY, 13, 1, 1, "10")]
    line_items = [(1, 1, "1", "10")] * 2 + [
        (1, None, "1", "10"),
        (1, 2, "", "10"),
        (1, 3, "1", None),
    ]
    line_items += [(None, 1, "1", "10"), (2, 1, "1", "10"), (3, 1, "n/d", "10")]
    tables = {**folder_tables(spark, basic_dir), "pedido": source("pedido", orders)}
    tables["item_pedido"] = source("item_pedido", line_items)
    with setting(spark, HOT_KEY_SETTING, hot_key_rows):
        category_rate.store_orders(warehouse, tables, Period.month("2021-01"))
    items_df = category_rate.explode_items(category_rate.orders_table(warehouse).read())
    assert collect_sorted_rows(items_df, "id_pedido", "id_parceiro", "id_produto") == [
        (1, 10, 1)
    ]


@pytest.mark.parametrize(
    ("codes", "n_bad"), [(["a", "a", "b", "", None], 4), (["a", None], 0), ([], 0)]
)
def test_uniqueness_check_counts_rows_in_single_scan(spark, frame, codes, n_bad):
    df, results = frame(zip(codes), "code string"), []
    n_read = count_input_records(
        spark,
        lambda: results.extend(validate("codes", df, [Unique("code")], fatal=False)),
    )
    assert [(result.n_rows, result.bad_rows) for result in results] == [
        (len(codes), n_bad)
    ]
    assert n_read == len(codes)


def test_reports_total_rows_when_table_check_only_counts_failures(spark):
    class SingleFailureCheck(TableCheck, kind="one_is_bad"):
        def count_bad(self, df):
            return 1

    (result,) = validate("ids", spark.range(3), [SingleFailureCheck("id")], fatal=False)
    assert (result.n_rows, result.bad_rows) == (3, 1)
