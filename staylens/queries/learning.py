"""Model training and batch inference over all listings.

Supervised models train on 80% of the rows with a known target and are evaluated on the other 20%.
Metrics are published with the model in `<subject>_evaluation`, predictions in `<subject>_prediction`.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from staylens.learning import anomalies, areas, prices, room_types, segments
from staylens.queries.inputs import all_listings, get_or_create_warehouse
from staylens.schema import AREA_COLUMNS
from staylens.sources.warehouse import Draft


def price_model(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train and publish a price model, and predict the price of every labelled listing."""
    listings = prices.split_by_price(all_listings(spark, data_dir))
    draft = get_or_create_warehouse(spark, destination).amend()
    prices.PriceModel.train(listings.where("split = 'train'"), draft)
    predictions = prices.PriceModel.load(draft).predict(listings)
    predictions = predictions.select(
        "id", "split", "room_type", "price", "predicted_price"
    )
    return _publish_predictions(draft, "price", predictions, prices.evaluate).drop(
        "room_type"
    )


def room_type_classifier(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Train and publish a room-type classifier, and predict every listing's room type."""
    listings = room_types.split_by_room_type(all_listings(spark, data_dir))
    draft = get_or_create_warehouse(spark, destination).amend()
    room_types.RoomTypeModel.train(listings.where("split = 'train'"), draft)
    predictions = room_types.RoomTypeModel.load(draft).predict(listings)
    predictions = predictions.select("id", "split", "room_type", "predicted_room_type")
    return _publish_predictions(draft, "room_type", predictions, room_types.evaluate)


def neighbourhood_from_coordinates(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Fit and publish area prototypes, and predict the neighbourhood of listings with coordinates."""
    listings = areas.split_by_area(all_listings(spark, data_dir))
    draft = get_or_create_warehouse(spark, destination).amend()
    prototypes = areas.fit_prototypes(listings.where("split = 'train'"))
    predictions = areas.predict(
        listings, draft.write(areas.PROTOTYPE_TABLE, prototypes)
    )
    predictions = predictions.select(
        "id", "split", *AREA_COLUMNS, "predicted_group", "predicted_neighbourhood"
    )
    return _publish_predictions(draft, "area", predictions, areas.evaluate).drop(
        *AREA_COLUMNS
    )


def listing_segments(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Cluster the listings into eight segments and publish each segment's centroid and size."""
    segmented_listings = segments.segment_listings(all_listings(spark, data_dir))
    centroids = segments.segment_centres(segmented_listings)
    get_or_create_warehouse(spark, destination).publish_table(
        "segment_centre", centroids
    )
    return segmented_listings.select("id", "segment")


def listing_anomaly_scores(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish baseline statistics and score each listing's deviation from them."""
    listings = all_listings(spark, data_dir)
    baseline = anomalies.fit_baseline(listings)
    stored_baseline = get_or_create_warehouse(spark, destination).publish_table(
        anomalies.BASELINE_TABLE, baseline
    )
    return anomalies.score(listings, stored_baseline)


def _publish_predictions(
    draft: Draft,
    table_prefix: str,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    stored_predictions = draft.write(f"{table_prefix}_prediction", predictions)
    draft.write(f"{table_prefix}_evaluation", evaluate(stored_predictions))
    draft.publish()
    return stored_predictions
