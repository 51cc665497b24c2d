"""The standard reports and their underlying rankings.

Each report reads the model at its destination, building the model first if it does not exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators.joins import union_by_name
from staylens.plans import rankings, reports
from staylens.queries import sql_fragments as sql
from staylens.queries.inputs import (
    all_listings,
    prepare_draft_model,
    publish_or_read_model,
    get_or_create_warehouse,
)

AVG_PRICE_BY_NEIGHBOURHOOD_SQL = f"""
SELECT neighbourhood, avg(price) AS average_price FROM {sql.LABELLED}
GROUP BY ALL ORDER BY average_price NULLS LAST, neighbourhood
"""


def avg_price_by_neighbourhood(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the mean nightly price per neighbourhood name, cheapest first."""
    return _publish_report(reports.AVG_PRICE, spark, data_dir, destination)


AVG_PRICE_BY_GROUP_SQL = f"""
SELECT neighbourhood_group, avg(price) AS average_price FROM {sql.LABELLED}
GROUP BY ALL ORDER BY average_price NULLS LAST, neighbourhood_group
"""


def avg_price_by_group(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the mean nightly price per neighbourhood group, cheapest first."""
    return _publish_report(reports.AVG_PRICE_GROUP, spark, data_dir, destination)


TOP_PRICED_LISTINGS_SQL = f"""
SELECT neighbourhood_group, room_type, id, name, price FROM {sql.PRICED}
QUALIFY row_number() OVER (PARTITION BY neighbourhood_group, room_type ORDER BY price DESC, id) <= 3
ORDER BY neighbourhood_group, room_type, price DESC, id
"""


def top_priced_listings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the three most expensive listings per neighbourhood group and room type."""
    return _publish_report(reports.TOP_LISTINGS, spark, data_dir, destination)


TOP_POPULAR_LISTINGS_SQL = f"""
SELECT neighbourhood_group, id, name, price, number_of_reviews, reviews_per_month,
    popularity_score, scaled_popularity_score, rank
FROM {sql.scored()} WHERE rank <= 3 ORDER BY neighbourhood_group, rank
"""


def top_popular_listings(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the three most popular listings per neighbourhood group, scored from 1 to 10."""
    return _publish_report(reports.POP_LISTINGS, spark, data_dir, destination)


REPORT_BUNDLE_PUBLISH_SQL = f"""
SELECT 'avg_price' AS report,
    row_number() OVER (ORDER BY average_price NULLS LAST, neighbourhood) AS position,
    neighbourhood AS label, NULL AS room_type, NULL AS id, average_price AS amount
FROM ({AVG_PRICE_BY_NEIGHBOURHOOD_SQL})
UNION ALL
SELECT 'avg_price_group',
    row_number() OVER (ORDER BY average_price NULLS LAST, neighbourhood_group),
    neighbourhood_group, NULL, NULL, average_price
FROM ({AVG_PRICE_BY_GROUP_SQL})
UNION ALL
SELECT 'top_listings', row_number() OVER (ORDER BY neighbourhood_group, room_type, price DESC, id),
    neighbourhood_group, room_type, id, price
FROM ({TOP_PRICED_LISTINGS_SQL})
UNION ALL
SELECT 'pop_listings', row_number() OVER (ORDER BY neighbourhood_group, rank),
    neighbourhood_group, NULL, id, popularity_score
FROM ({TOP_POPULAR_LISTINGS_SQL})
"""


def report_bundle_publish(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish the four reports as one bundle, and return its rows keyed by report and position."""
    warehouse = get_or_create_warehouse(spark, destination)
    bundle = reports.publish_bundle(
        publish_or_read_model(data_dir, warehouse), warehouse
    )
    columns_by_report = {
        reports.AVG_PRICE: ("neighbourhood", "average_price"),
        reports.AVG_PRICE_GROUP: ("neighbourhood_group", "average_price"),
        reports.TOP_LISTINGS: ("neighbourhood_group", "price"),
        reports.POP_LISTINGS: ("neighbourhood_group", "popularity_score"),
    }
    report_dfs = (
        bundle.read(report.name).withColumns(
            {
                "report": F.lit(report.name),
                "label": F.col(label_col),
                "amount": F.col(amount_col) * 1.0,
            }
        )
        for report, (label_col, amount_col) in columns_by_report.items()
    )
    return union_by_name(*report_dfs).select(
        "report", "position", "label", "room_type", "id", "amount"
    )


POPULARITY_RANKING_SQL = f"""
SELECT id, neighbourhood_group, popularity_score, scaled_popularity_score, rank,
    row_number() OVER (ORDER BY neighbourhood_group, popularity_score DESC NULLS LAST, id)
        AS position
FROM {sql.scored()}
"""


def popularity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings by popularity within each neighbourhood group, and add a global position."""
    return rankings.rank_by_popularity(all_listings(spark, data_dir))


PRICE_RANK_WITHIN_GROUP_SQL = f"""
SELECT id, neighbourhood_group, room_type, price,
    row_number() OVER (peers ORDER BY price DESC, id) AS rank,
    count(*) OVER peers AS peer_count,
    (rank() OVER (peers ORDER BY price) - 1) / count(*) OVER peers AS cheaper_share
FROM {sql.PRICED}
WINDOW peers AS (PARTITION BY neighbourhood_group, room_type)
"""


def price_rank_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank listings by price within each neighbourhood group and room type."""
    return rankings.rank_by_price(all_listings(spark, data_dir))


def _publish_report(
    report: reports.Report, spark: SparkSession, data_dir: str, destination: str | None
) -> DataFrame:
    draft = get_or_create_warehouse(spark, destination).amend()
    draft.write(report.name, report.rows(prepare_draft_model(draft, data_dir)))
    return report.read(draft.publish())
