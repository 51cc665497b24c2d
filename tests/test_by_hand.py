"""Test market, quality and history queries against hand-calculated results."""

import datetime as dt

import pytest

from staylens.queries import changes, market, quality
from tests.compare import assert_same_rows
from tests.samples import (
    HOME,
    PRIVATE,
    SHARED,
    sample_listings,
    listing,
    on_day,
    update,
    write_tables,
)

CHANGE_FEED = [
    update(4, 40, 1, price=120),
    update(1, 10, 1, price=150),
    update(2, 20, 1, price=150, name="Attic"),
    update(3, 30, 1, removed=True),
    update(6, 35, 2, removed=True),
    update(5, 35, 2, price=999),
    *[update(7, 15, 3, price=60)] * 2,
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, listings, **extra_tables: query(
        spark, write_tables(tmp_path, {"listings": listings, **extra_tables})
    )


def day_to_micros(day: float) -> int:
    return int(on_day(day).timestamp()) * 10**6


def test_market_rollup_subtotals_and_grand_total(run):
    totals_df = run(market.market_rollup, sample_listings()).where(
        "neighbourhood IS NULL"
    )
    expected = [
        (None, None, 8, 4, 230, 0, 1000),
        (None, HOME, 5, 3, 340, 100, 1000),
        (None, PRIVATE, 2, 2, 70, 60, 80),
        (None, SHARED, 1, 1, 0, 0, 0),
        ("North", None, 5, 2, 152, 60, 300),
        ("North", HOME, 4, 2, 175, 100, 300),
        ("North", PRIVATE, 1, 1, 60, 60, 60),
    ]
    assert_same_rows(
        totals_df.where("NOT neighbourhood_group <=> 'South'").drop("neighbourhood"),
        expected,
    )


def test_price_quantiles_outliers_and_clamped_means(run):
    listings = [
        listing(i, price=price) for i, price in enumerate([0, 100, 110, 120, 1000])
    ]
    quantiles = (5, 10, 100, 110, 120, 912)
    assert_same_rows(
        run(market.price_quantiles_exact, listings),
        [(HOME, *quantiles), (None, *quantiles)],
    )
    outliers_df = run(market.price_outliers, listings).select(
        "id", "low_fence", "high_fence", "side"
    )
    assert_same_rows(outliers_df, [(0, 70, 150, "low"), (4, 70, 150, "high")])
    assert_same_rows(
        run(market.clamped_avg_price, listings),
        [("North", "Alder", 5, 10, 912, 266, 250.4)],
    )


def test_host_portfolios(run):
    last_review = dt.date(2023, 5, 1)
    expected = [
        (10, 3, 200, 1, 3, 90, last_review, 1, False),
        (11, 2, 80, 1, 1, 25, last_review, 1, False),
        (12, 2, 540, 1, 1, 75, last_review, 1, False),
        (13, 1, 0, 1, 0, 0, last_review, 1, True),
    ]
    assert_same_rows(run(market.host_portfolio, sample_listings()), expected)


def test_reports_data_loss_label_variants_and_dependency_violations(run):
    listings = [
        listing(1),
        listing(2, price=None, host_name=None),
        listing(3, neighbourhood_group=None, room_type=None, price=7),
        listing(4, neighbourhood=" ALDER", latitude=float("nan"), price=30),
    ]
    losses = [
        ("complete", True, 1, 0.25, 100),
        ("no_price", True, 1, 0.25, None),
        ("no_group", False, 1, 0.25, 7),
        ("no_coordinates", True, 1, 0.25, 30),
    ]
    assert_same_rows(run(quality.model_loss_reconciliation, listings), losses)
    variants = [
        ("neighbourhood", "Alder", "Alder", 3, 2),
        ("neighbourhood", " ALDER", "Alder", 1, 2),
    ]
    assert_same_rows(run(quality.label_variants, listings), variants)
    violations = [("host_name", "10", 2, 4), ("neighbourhood_group", "Alder", 2, 3)]
    assert_same_rows(run(quality.check_functional_dependency, listings), violations)


def test_price_history_and_reload_diff(run):
    snapshot = [listing(1), listing(2, price=200)]
    periods = [
        (1, 1, 100, None, day_to_micros(10)),
        (1, 2, 150, day_to_micros(10), day_to_micros(30)),
        (1, 3, 120, day_to_micros(40), None),
        (2, 1, 200, None, day_to_micros(35)),
        (3, 1, 60, day_to_micros(15), None),
    ]
    assert_same_rows(
        run(changes.listing_price_history, snapshot, listing_updates=CHANGE_FEED),
        periods,
    )
    differences = [(1, "changed", "price", 100, 120), (2, "removed", None, 200, None)]
    differences.append((3, "added", None, None, 60))
    assert_same_rows(
        run(changes.reload_diff, snapshot, listing_updates=CHANGE_FEED), differences
    )


def test_avg_price_as_of_request_time(run):
    stats_by_day = {5: (2, 150), 10: (2, 175), 30: (2, 130), 35: (1, 60), 50: (2, 90)}
    requests = [
        {"request_id": day, "requested_at": on_day(day)} for day in stats_by_day
    ]
    snapshot = [listing(1), listing(2, price=200)]
    logs = {"listing_updates": CHANGE_FEED, "price_requests": requests}
    expected = [
        (day, day_to_micros(day), *stats) for day, stats in stats_by_day.items()
    ]
    assert_same_rows(run(changes.avg_price_as_of_request, snapshot, **logs), expected)
