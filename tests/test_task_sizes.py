"""Verify that task count scales with data volume while task size stays bounded."""

import uuid
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from takerate.operators.series import fill_missing_days
from takerate.plans.commission import flat_rate
from takerate.plans.orders.gaps import double_attributed_items
from takerate.plans.quality.audit import duplicate_keys, order_key_collisions
from takerate.plans.statistics.dependence import gold_category_independence
from takerate.session import setting
from takerate.sources.tables import folder_tables
from takerate.statements import statement
from tests.marketplace import BASIC_ORDERS, DIMENSIONS, write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
)


@pytest.fixture
def narrow(spark):
    """Return a session with a low per-task row limit."""
    session = spark.newSession()
    session.conf.set("spark.takerate.taskRows", "500")
    return session


def get_max_tasks_per_stage(spark, action):
    """Run the action and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = (
        stage
        for job in tracker.getJobIdsForGroup(job_group_id)
        for stage in tracker.getJobInfo(job).stageIds
    )
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


@pytest.fixture
def assert_widens(spark, narrow, awkward_dir):
    """Return a check that a low per-task byte limit increases a query's parallelism without changing its result."""
    n_tasks = 2 * spark.sparkContext.defaultParallelism + 8
    n_bytes = Path(awkward_dir, "pedido.parquet").stat().st_size
    narrow.conf.set("spark.takerate.taskFileBytes", str(n_bytes // n_tasks))

    def check_parallelism(query):
        expected = collect_sorted_rows(query(spark, awkward_dir))
        assert (
            get_max_tasks_per_stage(
                spark, lambda: assert_rows_equal(query(narrow, awkward_dir), expected)
            )
            >= n_tasks
        )

    return check_parallelism


def test_sparse_series_are_partitioned_by_gap_filled_size(narrow):
    df = narrow.range(400).selectExpr(
        "id div 2 AS g", "date_add('2024-01-01', int(id % 2 * 99)) AS day", "1 AS v"
    )
    partition_sizes = (
        fill_missing_days(df, ["g"], "v")
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(n for _, n in partition_sizes) == 20_000
        and max(n for _, n in partition_sizes) <= 1500
    )


def test_order_key_collisions_has_bounded_task_size(assert_widens):
    assert_widens(order_key_collisions)


def test_duplicate_keys_has_bounded_task_size(assert_widens):
    assert_widens(duplicate_keys)


def test_double_attributed_items_has_bounded_task_size(assert_widens):
    assert_widens(double_attributed_items)


def test_gold_category_independence_has_bounded_task_size(assert_widens):
    assert_widens(gold_category_independence)


def test_flat_rate_validation_and_report_have_bounded_task_size(
    spark, warehouse, basic_dir, monkeypatch
):
    task_counts = []
    original_validate = flat_rate.validate

    def validate_spy(*args, **kwargs):
        task_counts.append(
            get_max_tasks_per_stage(spark, lambda: original_validate(*args, **kwargs))
        )

    monkeypatch.setattr(flat_rate, "validate", validate_spy)
    n_tasks = spark.sparkContext.defaultParallelism + 8
    with setting(spark, "spark.takerate.taskFileBytes", str(1000 // n_tasks)):
        flat_rate.store_orders(warehouse, folder_tables(spark, basic_dir), strict=False)
        flat_rate.store_commission(warehouse)
        task_counts.append(
            get_max_tasks_per_stage(spark, lambda: flat_rate.store_report(warehouse))
        )
    assert len(task_counts) == 2 and min(task_counts) >= n_tasks
    report_df = (
        flat_rate.report_table(warehouse).read().select(*flat_rate.REPORT_COLUMNS)
    )
    assert_rows_equal(
        report_df, [(10, "2021-1", 6.0, 0, 6.0), (11, "2021-1", 3.6, 0, 3.6)]
    )


@pytest.mark.parametrize(
    ("largest_share", "join"), [("1m", "ShuffledHashJoin"), ("10b", "SortMergeJoin")]
)
def test_flat_rate_uses_sort_merge_join_only_for_large_catalog_partitions(
    narrow, tmp_path, monkeypatch, largest_share, join
):
    hot_key_items = [(order, 1, "1", str(order)) for order in range(500)]
    order_items = [
        *BASIC_ORDERS["item_pedido"],
        *hot_key_items,
        (1, None, "1", "10"),
        (1, 99, "1", "10"),
    ]
    products = [*DIMENSIONS["produto"], (1, "Mesa", 1), (2, "Cabo", 3)]
    data_dir = write_tables(
        tmp_path,
        DIMENSIONS | BASIC_ORDERS | {"item_pedido": order_items, "produto": products},
    )
    narrow.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    narrow.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", largest_share)
    plan_lines = []
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer, *args, **kwargs):
        writer._df.collect()
        plan_lines.extend(get_physical_plan(writer._df).splitlines())
        original_insert(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    assert_matches_sql(
        flat_rate.flat_rate_orders(narrow, data_dir),
        statement("flat_rate_orders"),
        data_dir,
    )
    (product_join,) = (line for line in plan_lines if "Join [id_produto" in line)
    assert join in product_join and "BuildLeft" not in product_join
