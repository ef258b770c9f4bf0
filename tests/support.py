"""Test helpers for comparing Spark results with reference SQL and inspecting plans, metrics and output files."""

import math
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the Parquet tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def _normalize_value(value: Any) -> Any:
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return repr(non_float_values), [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(_normalize_value, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, optionally selecting only ``columns``."""
    return _sort_rows((df.select(*columns) if columns else df).collect())


def _values_match(actual: Any, expected: Any) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and comparing floats with a tolerance."""
    actual = collect_sorted_rows(df)
    expected = _sort_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the result of a DuckDB query."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"got columns {df.columns}, expected {columns}"
    assert_rows_equal(df, rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[Any]:
    """Run ``action`` and return metrics for each executed stage. Spark may not retain skipped stages."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_ids = (
        info.stageId
        for info in map(tracker.getStageInfo, sorted(stage_ids))
        if info and info.numCompletedTasks
    )
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id)
        for stage_id in executed_ids
    ]


def list_parquet_files(directory: str) -> set[str]:
    """Return the relative paths of all Parquet files under a local directory."""
    root = Path(directory.removeprefix("file:"))
    return {str(path.relative_to(root)) for path in root.rglob("*.parquet")}
