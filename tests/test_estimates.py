"""Test that each approximate query is within its error bound of the exact result."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from staylens.plans.estimates import stratified_sample
from staylens.queries import estimates
from staylens.schema import LABEL_COLUMNS
from staylens.sources.tables import read_table
from tests.compare import assert_same_rows


@pytest.fixture(params=["odd_data", "medium_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str = "listings") -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet")).drop_duplicates()


def read_priced_listings(data_dir: str) -> pd.DataFrame:
    return table(data_dir).dropna(subset=[*LABEL_COLUMNS, "price"])


def test_approx_quantiles_are_within_rank_error(spark, data_dir):
    groups = read_priced_listings(data_dir).groupby("neighbourhood_group").price
    rows = estimates.approx_price_quantiles(spark, data_dir).collect()
    assert len(rows) == groups.ngroups
    for group, count, *quantile_prices in rows:
        prices = np.sort(groups.get_group(group))
        assert count == len(prices)
        for quantile, price in zip((0.025, 0.5, 0.975), quantile_prices):
            ranks = np.flatnonzero(prices == price) + 1
            assert np.abs(ranks - quantile * count).min() <= 0.001 * count + 1


def test_host_counts_are_within_five_percent(spark, data_dir):
    listings = table(data_dir).dropna(subset=[*LABEL_COLUMNS, "host_id"])
    groups = {None: listings, **dict(iter(listings.groupby("neighbourhood_group")))}
    rows = estimates.approx_distinct_hosts(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for group, count, estimate in rows:
        assert count == len(groups[group])
        assert estimate == pytest.approx(
            groups[group].host_id.nunique(), rel=0.05, abs=2
        )


def test_frequent_lookups_include_heavy_hitters_and_exclude_rare_names(spark, data_dir):
    names = table(data_dir, "price_requests").neighbourhood
    counts = names[names != ""].value_counts()
    total = counts.sum()
    rows = estimates.approx_frequent_lookups(spark, data_dir).collect()
    assert set(counts[counts >= 0.01 * total].index) <= {
        row.neighbourhood for row in rows
    }
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert (
            counts[name] >= 0.005 * total
            and abs(estimate - counts[name]) <= 0.005 * total
        )


def test_approx_price_near_points_is_bounded_by_inner_and_outer_boxes(spark, data_dir):
    listings = read_priced_listings(data_dir)
    probes = table(data_dir, "point_requests").set_index("probe_id")
    coords = listings[["latitude", "longitude"]].to_numpy()
    prices = listings.price.to_numpy()
    centres = dict(zip(probes.index, probes[["latitude", "longitude"]].to_numpy()))
    rows = estimates.approx_price_near_points(spark, data_dir).collect()
    assert sorted(row.probe_id for row in rows) == sorted(centres)
    for probe_id, count, mean in rows:
        with np.errstate(invalid="ignore"):
            distance = np.abs(coords - centres[probe_id]).max(axis=1)
        inner = prices[distance <= 0.009]
        border = np.sort(prices[(distance > 0.009) & (distance <= 0.011)])
        border_count = count - len(inner)
        assert 0 <= border_count <= len(border) and (mean is None) == (count == 0)
        border_sum = (mean or 0) * count - inner.sum()
        assert (
            border[:border_count].sum() - 0.01
            <= border_sum
            <= border[::-1][:border_count].sum() + 0.01
        )


def test_sample_is_ten_percent_per_stratum_and_deterministic(
    spark, data_dir, warehouse
):
    strata = (
        read_priced_listings(data_dir)
        .groupby(["neighbourhood_group", "room_type"])
        .price
    )
    rows = estimates.approx_avg_price_sampled(spark, data_dir, warehouse.path).collect()
    assert len(rows) == strata.ngroups
    within_tolerance = 0
    for *stratum, count, sample_size, mean in rows:
        prices = strata.get_group(tuple(stratum))
        assert (count, sample_size) == (len(prices), math.ceil(len(prices) / 10))
        within_tolerance += abs(mean - prices.mean()) <= 4 * prices.std(
            ddof=0
        ) / math.sqrt(sample_size)
    assert within_tolerance >= 0.9 * len(rows)
    resampled_df = stratified_sample(
        read_table(spark, data_dir, "listings").repartition(5, "price")
    )
    assert_same_rows(
        resampled_df.select("id"),
        warehouse.read("listing_sample").select("id").collect(),
    )
