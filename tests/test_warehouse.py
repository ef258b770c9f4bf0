"""Tests for overwriting catalog tables and their partitions."""

import threading
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from takerate.session import run_concurrently, setting
from takerate.sources.warehouse import OVERWRITE_MODE, Table
from tests.support import list_parquet_files, collect_sorted_rows


def days(spark, *day_numbers):
    return spark.createDataFrame(
        [(n, f"day {n}") for n in day_numbers], "n int, day string"
    )


def test_replace_overwrites_entire_table_even_in_dynamic_overwrite_mode(
    spark, warehouse
):
    table = warehouse.curated("days", partition_by="day")
    with setting(spark, OVERWRITE_MODE, "dynamic"):
        table.replace(days(spark, 1, 2))
        table.replace(days(spark, 3))
    assert (
        collect_sorted_rows(table.read(), "n") == [(3,)]
        and len(list_parquet_files(table.path)) == 1
    )


@pytest.mark.parametrize("partition_by", ["day", None])
def test_failed_replace_never_exposes_partial_data(
    spark, warehouse, monkeypatch, partition_by
):
    table = warehouse.curated("days", partition_by)
    original_overwrite = Table._overwrite
    table.replace(days(spark, 1, 2))
    with pytest.raises(Exception, match="unreadable"):
        table.replace(
            days(spark, 3).withColumn(
                "n", F.raise_error(F.lit("unreadable")).cast("int")
            )
        )
    assert collect_sorted_rows(table.read(), "n") == [(1,), (2,)]
    assert [path.name for path in Path(table.path).parent.iterdir()] == ["days"]

    def fail_after_partial_write(self, df, shuffle):
        original_overwrite(self, df.limit(1))
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Table, "_overwrite", fail_after_partial_write)
        table.replace(days(spark, 4, 5))
    assert collect_sorted_rows(table.read(), "n") == [(4,), (5,)]
    table.replace(table.read().withColumn("twice", 2 * F.col("n")))
    assert (
        collect_sorted_rows(table.read(), "twice")
        == collect_sorted_rows(spark.read.parquet(table.path), "twice")
        == [(10,), (8,)]
    )


def test_replace_partitions_drops_empty_covered_partitions_and_preserves_others(
    spark, warehouse
):
    table = warehouse.curated("days", partition_by="day")
    table.replace(days(spark, 1, 2, 3))
    table.replace_partitions(days(spark, 3, 4), covered={"day 2", "day 3"})
    assert table.partitions() == ["day 1", "day 3", "day 4"]
    assert collect_sorted_rows(table.read(), "n") == [(1,), (3,), (4,)]


def test_overwrite_mode_setting_is_thread_safe(spark):
    other_thread_entered = {"static": threading.Event(), "dynamic": threading.Event()}

    def set_and_read_mode(mode):
        with setting(spark, OVERWRITE_MODE, mode):
            other_thread_entered["static" if mode == "dynamic" else "dynamic"].set()
            other_thread_entered[mode].wait(0.3)
            return spark.conf.get(OVERWRITE_MODE)

    assert run_concurrently(spark, set_and_read_mode, other_thread_entered) == [
        "static",
        "dynamic",
    ]
    assert spark.conf.get(OVERWRITE_MODE, None) is None
