"""Shared business rules for listings: validity checks, popularity scoring and price aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.functions.numbers import finite_or_null, is_finite
from staylens.schema import LABEL_COLUMNS, LOCATION_COLUMNS

# Weight of reviews per month, relative to the review count, in the popularity score.
REVIEW_RATE_WEIGHT = 10.0

# Integer totals used to derive the mean price. Unlike means, they add and subtract exactly.
PRICE_TOTALS = ["listing_count", "price_count", "price_total"]


def has_required_labels() -> Column:
    """Check whether a listing has all three labels required for the fact table."""
    return F.expr(" AND ".join(f"{label} IS NOT NULL" for label in LABEL_COLUMNS))


def has_coordinates() -> Column:
    """Check whether a row has finite coordinates. Their range is not validated."""
    return is_finite(*LOCATION_COLUMNS)


def has_price() -> Column:
    """Check whether a listing has a non-null price. Zero and negative prices are accepted."""
    return F.isnotnull("price")


def review_rate() -> Column:
    """Return reviews per month, defaulting to 0 for null or non-finite values."""
    return F.zeroifnull(finite_or_null("reviews_per_month"))


def popularity_score(rate_weight: float = REVIEW_RATE_WEIGHT) -> Column:
    """Return the review count plus the weighted monthly rate, or null if the count is null."""
    return F.col("number_of_reviews") + review_rate() * rate_weight


def price_contributions(sign: str = "1") -> dict[str, Column]:
    """Return a listing's contributions to `PRICE_TOTALS`. A `sign` column of -1 retracts them."""
    exprs = [
        sign,
        f"IF(price IS NULL, 0, {sign})",
        f"{sign} * bigint(coalesce(price, 0))",
    ]
    return {name: F.expr(f"bigint({expr})") for name, expr in zip(PRICE_TOTALS, exprs)}


def price_totals(sign: str = "1") -> list[Column]:
    """Aggregate the `price_contributions` of listings into `PRICE_TOTALS`."""
    return [
        F.zeroifnull(F.sum(column)).alias(name)
        for name, column in price_contributions(sign).items()
    ]


def merged_price_totals() -> list[Column]:
    """Roll up rows of `PRICE_TOTALS` to a coarser grain."""
    return [F.sum(name).alias(name) for name in PRICE_TOTALS]


def average_price() -> Column:
    """Compute the mean price from a row of `PRICE_TOTALS`, or null if its price count is zero."""
    return F.try_divide("price_total", "price_count").alias("average_price")
