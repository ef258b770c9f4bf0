"""Streaming tests for out-of-order batches, replayed batches, late data and restarts."""

import random
from collections import Counter
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from takerate.statements import statement
from takerate.streaming.conversions import ViewConversion, ViewPurchaseJoin
from takerate.streaming.orders import LiveCommission, OrderIngest, live_report_table
from takerate.streaming.requests import (
    MinuteTraffic,
    PageCounts,
    TopCategories,
    stream_late_requests,
)
from takerate.streaming.sessions import CustomerSessions
from takerate.streaming.words import WordCount
from tests.marketplace import BEFORE_DST_CHANGE, build_edge_case_tables, log_line
from tests.support import collect_sorted_rows, run_sql

NOON = BEFORE_DST_CHANGE.replace(hour=12, minute=0, second=0)


@pytest.fixture
def scrambled(source):
    """Return a function that randomly splits a table's edge-case rows into three batches."""

    def split_into_batches(table_name):
        rows = build_edge_case_tables()[table_name]
        random.Random(3).shuffle(rows)
        return [source(table_name, rows[offset::3]) for offset in range(3)]

    return split_into_batches


@pytest.fixture
def requests_at(source):
    """Return a factory for customer 1's requests at the given seconds after noon, using each offset as the ID."""
    return lambda *seconds: source(
        "acesso_log",
        [(s, NOON, 1, "001", log_line(seconds_after_noon(s))) for s in seconds],
    )


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


@pytest.mark.parametrize("folder", ["awkward_dir", "medium_dir"])
def test_finalized_windows_count_all_requests_within_watermark(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    watermark_delay = timedelta(minutes=10)
    sql = f"SELECT ts, max(ts) OVER (ORDER BY dt_recebido) FROM ({statement('access_log_parse')})"
    requests = run_sql(sql, data_dir)[1]
    total_counts = Counter(ts.replace(second=0) for ts, _ in requests)
    on_time_counts = Counter(
        ts.replace(second=0) for ts, max_ts in requests if max_ts - ts < watermark_delay
    )
    cutoff = max(ts for ts, _ in requests) - watermark_delay - timedelta(minutes=1)

    rows = collect_sorted_rows(
        stream_late_requests(spark, data_dir), "window_start", "n_requests"
    )
    assert len(dict(rows)) == len(rows) and {
        minute for minute in on_time_counts if minute < cutoff
    } <= set(dict(rows))
    assert all(
        minute <= cutoff and on_time_counts[minute] <= n <= total_counts[minute]
        for minute, n in rows
    )
