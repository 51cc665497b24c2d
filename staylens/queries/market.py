"""Analyses of supply, prices and hosts."""

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import market
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import all_listings

MARKET_ROLLUP_SQL = f"""
SELECT neighbourhood_group, neighbourhood, room_type, count(*) AS listing_count,
    count(DISTINCT host_id) AS host_count, avg(price) AS average_price,
    min(price) AS min_price, max(price) AS max_price
FROM {sql.LABELLED}
GROUP BY ROLLUP (neighbourhood_group, neighbourhood), ROLLUP (room_type) HAVING count(*) > 0
"""


def market_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up market metrics at every geographic level, by room type and overall."""
    return market.rollup(all_listings(spark, data_dir))


PRICE_PIVOT_BY_ROOM_TYPE_SQL = f"""
SELECT neighbourhood_group, neighbourhood,
    avg(price) FILTER (room_type = 'Entire home/apt') AS entire_home,
    avg(price) FILTER (room_type = 'Private room') AS private_room,
    avg(price) FILTER (room_type = 'Shared room') AS shared_room,
    avg(price) FILTER (room_type = 'Hotel room') AS hotel_room,
    avg(price) FILTER (
        room_type NOT IN ('Entire home/apt', 'Private room', 'Shared room', 'Hotel room')
    ) AS other_rooms
FROM {sql.LABELLED} GROUP BY ALL
"""


def price_pivot_by_room_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each neighbourhood's average prices into one column per room type."""
    return market.pivot_by_room_type(all_listings(spark, data_dir))


PRICE_QUANTILES_EXACT_SQL = f"""
SELECT room_type, count(*) AS listing_count, quantile_cont(price, 0.025) AS p025,
    quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50,
    quantile_cont(price, 0.75) AS p75, quantile_cont(price, 0.975) AS p975
FROM {sql.PRICED} GROUP BY ROLLUP (room_type) HAVING count(*) > 0
"""


def price_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact price quantiles per room type and overall."""
    return market.compute_price_quantiles(all_listings(spark, data_dir))


CLAMPED_AVG_PRICE_SQL = f"""
SELECT neighbourhood_group, neighbourhood, count(*) AS listing_count, low, high,
    avg(price) AS average_price, avg(least(greatest(price, low), high)) AS clamped_average_price
FROM {sql.PRICED} JOIN (
    SELECT neighbourhood_group, quantile_cont(price, 0.025) AS low,
        quantile_cont(price, 0.975) AS high
    FROM {sql.PRICED} GROUP BY ALL
) USING (neighbourhood_group)
GROUP BY neighbourhood_group, neighbourhood, low, high
"""


def clamped_avg_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute winsorised neighbourhood means to limit the effect of placeholder and extreme prices."""
    return market.compute_clamped_average_prices(all_listings(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""
SELECT id, neighbourhood_group, neighbourhood, room_type, price, peer_count,
    q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence,
    if(price < low_fence, 'low', 'high') AS side
FROM {sql.PRICED} JOIN (
    SELECT neighbourhood_group, neighbourhood, room_type, count(*) AS peer_count,
        quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
    FROM {sql.PRICED} GROUP BY ALL
) USING (neighbourhood_group, neighbourhood, room_type)
WHERE price NOT BETWEEN low_fence AND high_fence
"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers within each neighbourhood and room type using the 1.5 * IQR rule."""
    return market.find_price_outliers(all_listings(spark, data_dir))


HOST_PORTFOLIO_SQL = """
SELECT host_id, count(*) AS listing_count, avg(price) AS average_price,
    count(DISTINCT neighbourhood_group) AS group_count,
    count(*) FILTER (room_type = 'Entire home/apt') AS entire_home_count,
    coalesce(sum(number_of_reviews), 0)::BIGINT AS review_total, max(last_review) AS last_review,
    max(calculated_host_listings_count) AS claimed_count,
    coalesce(claimed_count = listing_count, false) AS claim_matches
FROM listings WHERE host_id IS NOT NULL GROUP BY host_id
"""


def host_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each host's listings and validate the listing count reported by the source."""
    return market.summarise_host_portfolios(all_listings(spark, data_dir))


_SWEEP_CTES = ", ".join(f"""areas_{iteration} AS MATERIALIZED (
        SELECT neighbourhood_group, neighbourhood, avg(y - effect) AS effect
        FROM kept JOIN rooms_{iteration - 1} USING (room_type) GROUP BY 1, 2
    ), rooms_{iteration} AS MATERIALIZED (
        SELECT room_type, avg(y - effect) AS effect
        FROM kept JOIN areas_{iteration} USING (neighbourhood_group, neighbourhood) GROUP BY 1
    )""" for iteration in range(1, 11))

MIX_ADJUSTED_PRICE_SQL = f"""
WITH kept AS (SELECT *, ln(price) AS y FROM {sql.LABELLED} WHERE price > 0),
rooms_0 AS (SELECT DISTINCT room_type, 0 AS effect FROM kept), {_SWEEP_CTES}
SELECT neighbourhood_group, neighbourhood, count(*) AS listing_count, exp(avg(y)) AS typical_price,
    exp(max(effect) + (SELECT avg(effect) FROM kept JOIN rooms_10 USING (room_type)))
        AS adjusted_price
FROM kept JOIN areas_10 USING (neighbourhood_group, neighbourhood) GROUP BY 1, 2
"""


def mix_adjusted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood price levels adjusted for differences in room-type mix."""
    return market.compute_mix_adjusted_prices(all_listings(spark, data_dir))
