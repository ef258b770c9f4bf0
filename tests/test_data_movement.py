"""Tests for shuffle volume and disk usage."""

import re
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from takerate.operators import graph
from takerate.operators.hot_keys import HOT_KEY_SETTING
from takerate.plans.commission import flat_rate
from takerate.plans.quality.raw_zone import export_source_files
from takerate.sources.metadata import read_metadata
from takerate.sources.tables import folder_tables
from takerate.statements import statement
from tests.marketplace import DAY, DIMENSIONS, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    list_parquet_files,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def leftover_shuffle_bytes(spark):
    """Return a function that waits briefly for Spark's cleanup, then sums the sizes of the test's remaining shuffle files."""
    local_dirs = [
        Path(name)
        for name in spark._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    ]

    def list_shuffle_files():
        return {
            path
            for local_dir in local_dirs
            for path in local_dir.glob("*/shuffle_*.data")
        }

    def get_leftover_bytes():
        time.sleep(2)
        return sum(path.stat().st_size for path in list_shuffle_files() - initial_files)

    initial_files = list_shuffle_files()
    return get_leftover_bytes


def test_vertices_are_joined_to_edges_without_broadcast(frame):
    with graph._partition_graph(
        frame([(1, 2), (1, 3), (2, 3)], "src bigint, dst bigint")
    ) as partitioned_graph:
        messages = partitioned_graph.send(partitioned_graph.degrees).select("src", "id")
        assert_rows_equal(messages, [(1, 2), (1, 3), (2, 3)])
        assert (
            "SortMergeJoin" in get_physical_plan(messages).split("InMemoryRelation")[0]
        )


def test_flat_rate_orders_build_maps_after_shuffle_and_use_zstd(
    spark, basic_dir, warehouse
):
    tables = folder_tables(spark, basic_dir)
    table = flat_rate.orders_table(warehouse)
    matches = flat_rate.cross_match(tables)
    _, pre_shuffle_plan = get_physical_plan(
        flat_rate.with_item_maps(matches, by_day=True)
    ).split("Exchange hashpartitioning(partition")
    assert (
        "order_partner_items" not in pre_shuffle_plan
        and "order_unique_id" not in pre_shuffle_plan
    )
    flat_rate.store_orders(warehouse, tables, strict=False)
    assert_rows_equal(
        table.read().select(*flat_rate.ORDER_COLUMNS),
        collect_sorted_rows(flat_rate.with_item_maps(matches)),
    )
    assert {name.split(".")[-2] for name in list_parquet_files(table.path)} == {"zstd"}


def test_flat_rate_orders_sort_once_per_join_side_and_build_maps_after_day_sort(
    spark, basic_dir
):
    plan = get_physical_plan(
        flat_rate.with_item_maps(
            flat_rate.cross_match(folder_tables(spark, basic_dir)), by_day=True
        )
    )
    assert not re.search(r"HashAggregate\(keys=\[[^\]]*id_pedido", plan)
    assert plan.count("Sort [id_pedido") == 2
    _, pre_sort_plan = plan.split("Sort [partition")
    assert (
        "order_partner_items" not in pre_sort_plan
        and "order_unique_id" not in pre_sort_plan
    )


@pytest.mark.parametrize("hot_key_rows", ["2000", "5"])
def test_flat_rate_orders_group_nulls_and_fan_out_duplicates(
    spark, tmp_path, hot_key_rows
):
    # The malformed values are synthetic test data.
    pedido = [(1, DAY, 10, 1, 1, "10")] * 2 + [
        (1, "NaN", None, None, 1, ""),
        (1, None, None, None, 1, None),
    ]
    pedido += [
        (None, DAY, 10, 1, 1, "10"),
        (2, DAY, 11, 1, 1, "5"),
        (3, DAY, 11, 1, 1, "5"),
    ]
    items = [
        (1, 1, "1", "10"),
        (1, 1, "", None),
        (1, 2, "2", "n/d"),
        (1, 1, None, ""),
        (1, 1, "1", "10"),
    ]
    items += [(1, None, "1", "10"), (None, 1, "1", "10"), (2, 2, "1", "5")]
    produto = [(1, "Mesa", 1), (1, "Mesa", 1), (2, "Cabo", 2), (2, "Cabo", 3)]
    data_dir = write_tables(
        tmp_path,
        DIMENSIONS | {"pedido": pedido, "item_pedido": items, "produto": produto},
    )
    session = spark.newSession()
    session.conf.set(HOT_KEY_SETTING, hot_key_rows)
    assert_matches_sql(
        flat_rate.flat_rate_orders(session, data_dir),
        statement("flat_rate_orders"),
        data_dir,
    )


def test_open_triangles_keep_only_candidate_neighbours_per_edge(frame):
    adjacency = frame([(1, [7, 3, 5]), (2, [5])], "low bigint, above_low array<bigint>")
    assert_rows_equal(graph._open_triangles(adjacency), [(1, 7, [3, 5]), (1, 3, [5])])


def test_flat_rate_commission_uses_zstd(spark, basic_dir, warehouse):
    flat_rate.store_orders(warehouse, folder_tables(spark, basic_dir), strict=False)
    flat_rate.store_commission(warehouse)
    assert {
        name.split(".")[-2]
        for name in list_parquet_files(flat_rate.commission_table(warehouse).path)
    } == {"zstd"}


def test_export_skips_shuffle_with_one_partition_per_core(
    spark, tmp_path, leftover_shuffle_bytes
):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    export_source_files(
        {"pedido": df}, {"pedido": read_metadata()["pedido"]}, str(tmp_path)
    )
    assert leftover_shuffle_bytes() == 0
    assert spark.read.csv(str(tmp_path / "pedido.csv"), header=True).count() == 1000
