from __future__ import annotations

import random
from itertools import accumulate, groupby

import pytest

from tests.compare import assert_rows
from tidymill import operators
from tidymill.functions import descending

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(2)
ROWS = [
    (3 * id_, _rng.choice([1, 1, 1, 2, 3, None]), _rng.choice([-1, 0, 5, None]))
    for id_ in range(400)
]
SORTED_ROWS = sorted(
    ROWS,
    key=lambda row: (
        row[1] is None,
        row[1] or 0,
        row[2] is None,
        -(row[2] or 0),
        row[0],
    ),
)


@pytest.fixture
def table(spark):
    return spark.createDataFrame(
        ROWS, "id bigint, key bigint, value bigint"
    ).repartition(5)


@pytest.fixture
def order(spark):
    return ["key", descending("value"), "id"]


def test_with_row_index_sorts_and_assigns_consecutive_indices(table, order):
    expected = [(*row, index) for index, row in enumerate(SORTED_ROWS)]
    assert_rows(operators.with_row_index(table, order), expected, ordered=True)


def test_head_respects_sort_order(table, order):
    assert_rows(operators.head(table, order, 3), SORTED_ROWS[:3], ordered=True)


def test_lookup_position_handles_negative_and_out_of_range_indices(table, order):
    result_df = operators.lookup_position(
        table, order, [0, 200, 200, -1, 399, 400, -401]
    )
    assert_rows(result_df, [(index, *SORTED_ROWS[index]) for index in (0, 200, 399)])


def test_group_index_continues_across_partitions(table, order):
    groups = groupby(SORTED_ROWS, key=lambda row: row[1])
    expected = [(*row, index) for _, rows in groups for index, row in enumerate(rows)]
    assert_rows(
        operators.with_group_index(table, ["key"], order[1:], "place"), expected
    )


def test_running_totals_continue_across_partitions_and_skip_nulls(table):
    totals = accumulate(value or 0 for _, _, value in ROWS)
    expected = [(*row, running_total) for row, running_total in zip(ROWS, totals)]
    assert_rows(
        operators.with_running_totals(table, ["id"], {"so_far": "value"}), expected
    )


def test_lookup_position_on_empty_table_returns_no_rows(table, order):
    assert_rows(operators.lookup_position(table.limit(0), order, [0, -1]), [])
