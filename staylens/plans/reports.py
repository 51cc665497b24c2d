"""The four standard reports. Each reduces the fact table by key before joining the dimensions."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.listings import (
    REVIEW_RATE_WEIGHT,
    average_price,
    has_price,
    merged_price_totals,
    popularity_score,
    price_totals,
)
from staylens.operators.ordering import number_rows, top_k
from staylens.plans.model import Model
from staylens.plans.rankings import (
    PRICE_PEER_KEYS,
    get_top_k_by_popularity,
    compute_score_range,
    with_scaled_score,
)
from staylens.session import run_concurrently
from staylens.sources.warehouse import Release, Warehouse

LISTINGS_PER_GROUP = 3


def average_price_by(model: Model, label: str) -> DataFrame:
    """The mean price per 'neighbourhood' name or per 'neighbourhood_group'."""
    totals = model.facts.groupBy("neighbourhood_id").agg(*price_totals())
    by_label = model.with_area(totals).groupBy(label).agg(*merged_price_totals())
    return by_label.select(label, average_price())


def top_priced(model: Model, k: int = LISTINGS_PER_GROUP) -> DataFrame:
    """Return the `k` most expensive listings per group and room type, breaking ties by lowest id."""
    price_desc_order = [F.desc("price"), "id"]
    priced = model.facts.where(has_price())
    candidates = top_k(
        priced, ["neighbourhood_id", "room_type_id"], price_desc_order, k
    )
    top_listings = top_k(
        model.with_labels(candidates), PRICE_PEER_KEYS, price_desc_order, k
    )
    return top_listings.select(*PRICE_PEER_KEYS, "id", "name", "price")


def top_popular(
    model: Model, k: int = LISTINGS_PER_GROUP, rate_weight: float = REVIEW_RATE_WEIGHT
) -> DataFrame:
    """Return the `k` most popular listings per group, with scores scaled over the whole market."""
    scored = model.facts.withColumn("popularity_score", popularity_score(rate_weight))
    candidates = model.with_area(get_top_k_by_popularity(scored, "neighbourhood_id", k))
    top_listings = get_top_k_by_popularity(candidates, "neighbourhood_group", k)
    return with_scaled_score(top_listings, compute_score_range(scored)).select(
        "neighbourhood_group",
        "id",
        "name",
        "price",
        "number_of_reviews",
        "reviews_per_month",
        "popularity_score",
        "scaled_popularity_score",
        "rank",
    )


@dataclass(frozen=True)
class Report:
    """A report definition: table name, build function and sort order."""

    name: str
    build: Callable[[Model], DataFrame]
    order: Callable[[], list[Column | str]]

    def rows(self, model: Model) -> DataFrame:
        """Build and sort the report."""
        return self.build(model).orderBy(*self.order())

    def numbered_rows(self, model: Model) -> DataFrame:
        """Build the report with a `position` column so that any reader can restore the sort order."""
        return number_rows(self.build(model), self.order(), "position")

    def read(self, release: Release) -> DataFrame:
        """Read and sort the stored report."""
        return release.read(self.name).orderBy(*self.order())


AVG_PRICE = Report(
    "avg_price",
    partial(average_price_by, label="neighbourhood"),
    lambda: [F.asc_nulls_last("average_price"), "neighbourhood"],
)
AVG_PRICE_GROUP = Report(
    "avg_price_group",
    partial(average_price_by, label="neighbourhood_group"),
    lambda: [F.asc_nulls_last("average_price"), "neighbourhood_group"],
)
TOP_LISTINGS = Report(
    "top_listings",
    top_priced,
    lambda: ["neighbourhood_group", "room_type", F.desc("price"), "id"],
)
POP_LISTINGS = Report(
    "pop_listings", top_popular, lambda: ["neighbourhood_group", "rank"]
)

REPORTS = [AVG_PRICE, AVG_PRICE_GROUP, TOP_LISTINGS, POP_LISTINGS]


def publish_bundle(model: Model, destination: Warehouse) -> Release:
    """Publish the reports as one ordered bundle, replacing any previous bundle.

    The reports are written sequentially to a single draft. Readers switch to the new bundle only
    once it is complete.
    """
    numbering_tasks = (partial(report.numbered_rows, model) for report in REPORTS)
    draft = destination.amend()
    for report, df in zip(
        REPORTS, run_concurrently(destination.spark, *numbering_tasks)
    ):
        draft.write(report.name, df.sortWithinPartitions("position"))
    return draft.publish()
