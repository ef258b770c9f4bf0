"""Tests that compare running totals, hot key handling and daily series with plain Python implementations."""

from collections import Counter
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from takerate.functions.parsing import parse_json_int
from takerate.operators.graph import pagerank
from takerate.operators.hot_keys import HOT_KEY_SETTING, HotKeys, tiled_join
from takerate.operators.running import with_running_aggregates, with_previous
from takerate.operators.selection import MAX_KEY_RANGES, KeySelection, get_sorted_copy
from takerate.operators.series import fill_missing_days, with_exponential_smoothing
from takerate.scratch import shared_folder
from takerate.session import setting
from takerate.sources.files import list_folder
from tests.support import assert_rows_equal, collect_sorted_rows


def test_running_aggregates_and_lag_handle_groups_spanning_partitions(frame, rng):
    sizes = {"hot": 700, None: 250, "one": 1, "small": 49}
    groups = {
        group: [rng.randint(-9, 9) for _ in range(size)]
        for group, size in sizes.items()
    }
    rows = [
        (group, step, value)
        for group, values in groups.items()
        for step, value in enumerate(values)
    ]
    shuffled = frame(rng.sample(rows, len(rows)), "g string, step int, v int")
    sums = [total for values in groups.values() for total in accumulate(values)]
    maxima = [
        maximum for values in groups.values() for maximum in accumulate(values, max)
    ]

    aggregated = with_running_aggregates(
        shuffled, ["g"], ["step"], sums={"sum": F.col("v")}, maxima={"peak": F.col("v")}
    )
    assert_rows_equal(
        aggregated,
        [(*row, total, maximum) for row, total, maximum in zip(rows, sums, maxima)],
    )
    lagged = with_previous(shuffled, ["g"], ["step"], "before").select(
        "g", "step", "before.step"
    )
    assert_rows_equal(
        lagged, [(group, step, step - 1 if step else None) for group, step, _ in rows]
    )


def test_hot_key_join_returns_all_matches_and_spreads_across_partitions(spark, frame):
    rows = [(0 if i < 200 else i // 2, i) for i in range(300)]
    with setting(spark, HOT_KEY_SETTING, "20"):
        pairs = tiled_join(
            frame(rows, "k int, a int"), frame(rows, "k int, b int"), "k"
        )
    joined = pairs.select("a", "b", F.spark_partition_id()).collect()
    assert sorted(row[:2] for row in joined) == [
        (a, b) for left_key, a in rows for right_key, b in rows if left_key == right_key
    ]
    assert max(Counter(row[2] for row in joined).values()) < len(joined) / 2


def test_totals_are_correct_for_hot_and_regular_keys(spark, frame):
    rows = [(0 if i < 200 else i // 4, i % 3 or None) for i in range(300)]
    df = frame(rows, "k int, v int")
    with setting(spark, HOT_KEY_SETTING, "20"):
        hot_keys = HotKeys.find("k", df)
    totals = hot_keys.route(
        [df],
        lambda strategy, subset: strategy.with_totals(
            subset, {"sum": F.sum("v")}, {"kinds": F.col("v")}
        ),
    )
    values = {
        key: [value for row_key, value in rows if row_key == key and value]
        for key, _ in rows
    }
    assert collect_sorted_rows(hot_keys.values, "k") == [(0,)]
    assert_rows_equal(
        totals,
        [(key, value, sum(values[key]), len(set(values[key]))) for key, value in rows],
    )


def test_exponential_smoothing_matches_recurrence_over_long_series(frame, rng):
    sales = {
        offset: rng.uniform(1, 1e6)
        for offset in (0, *rng.sample(range(1, 5000), 150), 5000)
    }
    daily = frame(
        [(1, date(2000, 1, 1) + timedelta(day), sales[day]) for day in sales],
        "g int, day date, v double",
    )
    smoothed = (
        with_exponential_smoothing(
            fill_missing_days(daily, ["g"], "v"), ["g"], "v", alpha=0.2
        )
        .orderBy("day")
        .collect()
    )
    expected = accumulate(
        (sales.get(day, 0) for day in range(5001)),
        lambda acc, value: 0.2 * value + 0.8 * acc,
    )
    assert [row.smoothed for row in smoothed] == pytest.approx(
        list(expected), rel=1e-9, abs=0
    )


def test_outlier_keys_get_separate_ranges_and_preserve_data_skipping(
    spark, frame, tmp_path
):
    spark.range(400_000).select(
        (F.col("id") * 7919 % 400_000).alias("key")
    ).write.parquet(f"{tmp_path}/scattered")
    sorted_df = get_sorted_copy(
        spark.read.parquet(f"{tmp_path}/scattered"), "key", f"{tmp_path}/ordered"
    )
    selection = KeySelection.of(
        "key", frame(zip([3, None, 2**63 - 1, *range(399_000, 399_500)]), "key bigint")
    )
    assert (
        len(selection.bands) <= MAX_KEY_RANGES
        and sum(upper - lower + 1 for lower, upper in selection.bands) == 502
    )

    filtered_df = selection.in_range(sorted_df)
    assert len(filtered_df.collect()) == 501
    scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() < 400_000 / 5


def test_sorted_copy_is_rebuilt_only_when_source_changes(spark, tmp_path):
    def read_sorted_copy():
        return get_sorted_copy(
            spark.read.parquet(f"{tmp_path}/table"), "id", f"{tmp_path}/copy"
        )

    spark.range(3).write.parquet(f"{tmp_path}/table")
    assert set(read_sorted_copy().inputFiles()) == set(read_sorted_copy().inputFiles())
    spark.range(2).write.mode("append").parquet(f"{tmp_path}/table")
    assert read_sorted_copy().count() == 5


def test_scratch_table_count_does_not_grow_with_iterations(spark, frame):
    edges = frame([(1, 2), (2, 1)], "src bigint, dst bigint")
    table_counts = []
    for iterations in (1, 6):
        existing_tables = set(list_folder(spark, shared_folder(spark)))
        assert pagerank(edges, iterations).count() == 2
        table_counts.append(
            len(set(list_folder(spark, shared_folder(spark))) - existing_tables)
        )
    assert table_counts[0] == table_counts[1]


def test_parse_json_int_requires_single_valid_object(frame):
    # All inputs except the first two are deliberately invalid.
    texts = [
        '{"k":5}',
        ' {"x":[1],"k":5}\n',
        '{"k":5}] {"x":1}',
        '{"k":5},{"k":6}]',
        '{"k":5} x',
        '[{"k":5}]',
    ]
    texts += ["", None]
    parsed = frame(enumerate(texts), "n int, text string").select(
        "n", parse_json_int(F.col("text"), "k")
    )
    assert_rows_equal(parsed, [(i, 5 if i < 2 else None) for i in range(len(texts))])
