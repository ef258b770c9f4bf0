"""Scalability tests for shuffle counts, broadcast limits, skew handling and shared storage."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from takerate import scratch
from takerate.plans.commission.category_rate import commission_per_order
from takerate.plans.orders.attribution import item_attribution
from takerate.plans.orders.dimensions import gold_customers, sold_lines, with_tier
from takerate.session import apply_defaults
from takerate.sources import database
from tests.marketplace import DAY, write_tables
from tests.support import list_parquet_files, get_physical_plan


@pytest.fixture
def large(spark):
    """Return a session that plans queries as if every table were large."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    apply_defaults(session)
    return session


def test_attribution_shuffles_orders_and_items_once_each(large, small_dir):
    assert get_physical_plan(item_attribution(large, small_dir)).count("Exchange") == 2


def test_dimensions_are_broadcast_only_when_small(spark, large, small_dir):
    assert (
        get_physical_plan(sold_lines(spark, small_dir)).count(
            "Exchange hashpartitioning"
        )
        <= 3
    )
    assert "Broadcast" not in get_physical_plan(sold_lines(large, small_dir))


def test_tier_lookup_uses_skew_join_for_hot_customer_key(large):
    ids_df = large.range(90_000, numPartitions=8)
    skewed_df = ids_df.withColumn(
        "id_cliente", F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id"))
    )
    customers_df = ids_df.select(
        F.col("id").alias("id_cliente"), F.lit("1").alias("flag_ouro")
    )
    totals_df = (
        with_tier(skewed_df, gold_customers(customers_df))
        .groupBy("id_cliente", "is_gold")
        .sum("id")
    )
    totals_df.collect()
    assert "skew=true" in get_physical_plan(totals_df)


def test_attribution_distributes_skewed_order_across_partitions(large, tmp_path):
    orders = [(1, DAY, 10, 1, 1, "1")] * 10_000
    order_items = [(1, product, "1", str(product)) for product in range(30_000)]
    attributed_df = item_attribution(
        large, write_tables(tmp_path, {"pedido": orders, "item_pedido": order_items})
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in attributed_df.select(F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 30_000 and max(partition_sizes.values()) < 15_000


def test_catalog_above_broadcast_threshold_does_not_reshuffle_attributed_lines(
    large, medium_dir
):
    large.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    plan = get_physical_plan(commission_per_order(sold_lines(large, medium_dir)))
    assert (
        plan.count("Exchange hashpartitioning(id_produto")
        == plan.count("Exchange hashpartitioning(id_pedido")
        == 2
    )


def test_session_config_overrides_defaults(spark):
    session = spark.newSession()
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    session.conf.set(key, "false")
    apply_defaults(session)
    assert session.conf.get(key) == "false"


def test_intermediates_use_checkpoint_dir_and_cleanup_is_scoped_to_batch(spark):
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    materialized_df = scratch.materialize(spark.range(3))
    initial_files = list_parquet_files(checkpoint_dir)
    with scratch.short_lived_intermediates(spark):
        scratch.materialize(materialized_df)
        assert list_parquet_files(checkpoint_dir) > initial_files
    assert (
        list_parquet_files(checkpoint_dir) == initial_files
        and materialized_df.count() == 3
    )


def test_cluster_requires_shared_storage_and_external_database(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(scratch, "CHECKPOINT_SETTING", "spark.takerate.unset")
    for resolve_location in (scratch.shared_folder, database.default_url):
        with pytest.raises(RuntimeError, match="every executor can reach"):
            resolve_location(spark)
