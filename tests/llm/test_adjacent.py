"""Tests for lag and lead values in a global ordering, across range partition boundaries."""

import pytest

from takerate.llm.adjacent import with_adjacent
from tests.support import assert_rows_equal


@pytest.mark.parametrize("circular", [False, True])
@pytest.mark.parametrize("n_rows", [0, 1, 2, 5, 100])
def test_adds_previous_and_next_values(frame, n_rows, circular):
    def value_at(i):
        return f"value {i % n_rows}" if circular or 0 <= i < n_rows else None

    df = frame(
        ((i, value_at(i)) for i in reversed(range(n_rows))), "place bigint, part string"
    )
    expected = [
        (i, value_at(i), value_at(i - 1), value_at(i + 1)) for i in range(n_rows)
    ]
    assert_rows_equal(with_adjacent(df, "place", "part", circular), expected)


def test_circular_order_with_duplicate_keys_forms_single_cycle(frame):
    df = frame(((str(i % 3), i) for i in range(30)), "key string, value int")
    successors = dict(
        with_adjacent(df, "key", "value", circular=True)
        .select("value", "following")
        .collect()
    )
    visited = [0]
    for _ in range(30):
        visited.append(successors[visited[-1]])
    assert len(set(visited)) == 30 and visited[-1] == 0
