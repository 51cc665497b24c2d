"""Test range-partitioned operators against plain Python, with a hot key spanning most partitions."""

import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.operators.ordering import number_rows, with_row_number, top_k
from staylens.operators.quantiles import exact_quantiles
from staylens.operators.skew import split_skewed_groups
from staylens.operators.windows import SortedGroups
from tests.compare import assert_same_rows
from tests.samples import make_dataframe

SCHEMA = "key string, time int, value int"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    keys = ["hot"] * 12 + ["a", "b", "", "warm", "warm", "warm", "z", None]
    times = rng.sample(range(1000), 300)
    return [
        (rng.choice(keys), time, rng.choice([None, None, 1, 1, 2, -7]))
        for time in times
    ]


def sorted_groups(rows):
    sorted_rows = sorted(rows, key=lambda row: (repr(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_rows, lambda row: row[0])]


def test_skew_split_isolates_only_largest_groups(spark, spread, rows):
    assert split_skewed_groups(make_dataframe(spark, rows, SCHEMA), ["key"])[1] is None
    regular_df, skewed_df = split_skewed_groups(
        make_dataframe(spread, rows, SCHEMA), ["key"]
    )
    skewed_keys = {row.key for row in skewed_df.collect()}
    assert {"hot", "warm"} <= skewed_keys and len(skewed_keys) == 5
    assert_same_rows(skewed_df, [row for row in rows if row[0] in skewed_keys])
    assert_same_rows(regular_df, [row for row in rows if row[0] not in skewed_keys])


@pytest.mark.parametrize("size", [0, 1, 3, 300])
def test_row_numbers_are_consecutive_in_sort_order(spread, rows, size):
    numbered_df = number_rows(
        make_dataframe(spread, rows[:size], SCHEMA), [F.desc("time")], "number"
    )
    sorted_rows = sorted(rows[:size], key=lambda row: -row[1])
    assert_same_rows(
        numbered_df, [(*row, number) for number, row in enumerate(sorted_rows, 1)]
    )


def test_row_numbers_restart_in_each_group(spread, rows):
    numbered_df = with_row_number(
        make_dataframe(spread, rows, SCHEMA), ["key"], ["time"], "number", "size"
    )
    expected = [
        (*row, number, len(group))
        for group in sorted_groups(rows)
        for number, row in enumerate(group, 1)
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("k", [2, 5000])
def test_top_k_keeps_the_first_rows_of_each_group(spread, rows, k):
    expected = [
        (*row, rank)
        for group in sorted_groups(rows)
        for rank, row in enumerate(group[:k], 1)
    ]
    assert_same_rows(
        top_k(make_dataframe(spread, rows, SCHEMA), ["key"], ["time"], k), expected
    )


@pytest.mark.parametrize(
    "gap", [(0, 0), (100, 900)], ids=["all rows", "emptied slices"]
)
def test_window_functions_span_partition_boundaries(spread, rows, gap):
    value_col = F.col("value")
    result_df = (
        SortedGroups.of(make_dataframe(spread, rows, SCHEMA), ["key"], ["time"])
        .where(~F.col("time").between(*gap))
        .with_previous("previous", value_col)
        .with_next("next", value_col)
        .with_running_totals({"total": value_col})
        .rows()
    )
    expected = []
    for group in sorted_groups([row for row in rows if not gap[0] <= row[1] <= gap[1]]):
        values = [None, *(row[2] for row in group), None]
        for i, row in enumerate(group):
            running_total = sum(filter(None, values[: i + 2]))
            expected.append((*row, values[i], values[i + 2], running_total))
    assert len(result_df.inputFiles()) > 1
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_quantiles_match_numpy(spread, rows, keys):
    quantiles = {"least": 0, "low": 0.025, "median": 0.5, "high": 0.975, "greatest": 1}
    values = [(key, None if value is None else time // 20) for key, time, value in rows]
    result_df = exact_quantiles(
        make_dataframe(spread, values, "key string, x int"), keys, "x", quantiles
    )
    groups = {}
    for key, value in values:
        if value is not None:
            groups.setdefault((key,) if keys else (), []).append(value)
    expected = [
        (*key, len(group), *map(float, np.quantile(group, list(quantiles.values()))))
        for key, group in groups.items()
    ]
    assert_same_rows(result_df, expected)
