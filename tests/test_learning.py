"""Test the models for holdout performance, label leakage and predictions on edge-case rows."""

import math

import numpy as np
import pytest

from staylens.learning import anomalies, room_types, segments
from staylens.queries import learning
from staylens.schema import AREA_COLUMNS, LABEL_COLUMNS
from tests.compare import assert_same_rows, to_tuples
from tests.samples import HOME, SHARED, frame, listing, read_rows, write_tables


def write_modified_test_labels(data_dir: str, output_dir, get_overrides) -> str:
    rows = read_rows(data_dir, "listings")
    return write_tables(
        output_dir,
        {"listings": [r | get_overrides(r) if r["id"] % 5 == 0 else r for r in rows]},
    )


def test_price_model_beats_room_type_mean_baseline(spark, medium_data, warehouse):
    predictions_df = learning.price_model(spark, medium_data, warehouse.path)
    test_set = predictions_df.where("split = 'test'").toPandas()
    error = np.log(test_set.predicted_price / test_set.price).abs().mean()
    metrics = warehouse.read("price_evaluation").first()
    assert metrics.model_error == pytest.approx(error)
    assert metrics.model_error <= 0.9 * metrics.baseline_error


def test_price_model_scores_all_eligible_listings_without_label_leakage(
    spark, odd_data, tmp_path
):
    predictions = to_tuples(learning.price_model(spark, odd_data).drop("price"))
    rows = read_rows(odd_data, "listings")
    assert len(predictions) == sum(
        all(row[label] is not None for label in LABEL_COLUMNS) for row in rows
    )
    assert all(0 < price < math.inf for *_, price in predictions)
    modified_dir = write_modified_test_labels(
        odd_data, tmp_path, lambda row: {"price": 7} if (row["price"] or 0) > 0 else {}
    )
    assert_same_rows(
        learning.price_model(spark, modified_dir).drop("price"), predictions
    )


def test_classifier_beats_majority_class_baseline(spark, medium_data, warehouse):
    predictions_df = learning.room_type_classifier(spark, medium_data, warehouse.path)
    test_set = predictions_df.where("split = 'test'").toPandas()
    accuracy = (test_set.room_type == test_set.predicted_room_type).mean()
    metrics = warehouse.read("room_type_evaluation").first()
    assert metrics.model_accuracy == pytest.approx(accuracy)
    assert metrics.model_accuracy >= metrics.baseline_accuracy + 0.15


def test_classifier_scores_all_listings_without_label_leakage(
    spark, odd_data, tmp_path
):
    predictions = to_tuples(
        learning.room_type_classifier(spark, odd_data).drop("room_type")
    )
    assert len(predictions) == len(read_rows(odd_data, "listings"))
    assert {room_type for *_, room_type in predictions} <= set(room_types.CLASSES)
    modified_dir = write_modified_test_labels(
        odd_data,
        tmp_path,
        lambda row: {"room_type": SHARED} if row["room_type"] == HOME else {},
    )
    assert_same_rows(
        learning.room_type_classifier(spark, modified_dir).drop("room_type"),
        predictions,
    )


@pytest.mark.parametrize("size", ["small_data", "medium_data"])
def test_area_model_meets_holdout_accuracy_threshold(spark, request, size, warehouse):
    data_dir = request.getfixturevalue(size)
    true_areas = {
        row["id"]: [row[label] for label in AREA_COLUMNS]
        for row in read_rows(data_dir, "listings")
    }
    predictions_df = learning.neighbourhood_from_coordinates(
        spark, data_dir, warehouse.path
    )
    accuracy = np.mean(
        [
            true_areas[i] == area
            for i, split, *area in predictions_df.collect()
            if split == "test"
        ]
    )
    assert warehouse.read("area_evaluation").first().model_accuracy == pytest.approx(
        accuracy
    )
    assert accuracy >= 0.75


def test_area_model_scores_listings_near_training_points_without_label_leakage(
    spark, odd_data, tmp_path
):
    rows = {row["id"]: row for row in read_rows(odd_data, "listings")}
    predictions = to_tuples(learning.neighbourhood_from_coordinates(spark, odd_data))
    train_set = [
        rows[listing_id] for listing_id, split, *_ in predictions if split == "train"
    ]
    known_areas = {tuple(row[label] for label in AREA_COLUMNS) for row in train_set}
    train_coords = np.array([(row["latitude"], row["longitude"]) for row in train_set])
    for listing_id, _, *area in predictions:
        if tuple(area) not in known_areas:
            coords = rows[listing_id]["latitude"], rows[listing_id]["longitude"]
            assert (
                area == [None, None]
                and np.abs(train_coords - coords).max(axis=1).min() > 0.01
            )
    modified_dir = write_modified_test_labels(
        odd_data,
        tmp_path,
        lambda row: {"neighbourhood": "Elm"} if row["neighbourhood"] else {},
    )
    assert_same_rows(
        learning.neighbourhood_from_coordinates(spark, modified_dir), predictions
    )


def test_segments_are_compact_and_converged(spark, medium_data, warehouse):
    segment_by_id = dict(
        learning.listing_segments(spark, medium_data, warehouse.path).collect()
    )
    measures = {
        row["id"]: values
        for row in read_rows(medium_data, "listings")
        if None not in (values := [row[name] for name in segments.MEASURES])
        and min(values) >= 0
    }
    assert segment_by_id.keys() == measures.keys() and set(
        segment_by_id.values()
    ) == set(range(8))
    features = np.log1p(list(measures.values()))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assignments = np.array([segment_by_id[listing_id] for listing_id in measures])
    centroids = np.array(
        [features[assignments == segment].mean(axis=0) for segment in range(8)]
    )
    nearest = np.square(features[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert (nearest == assignments).mean() >= 0.95
    assert (
        np.square(features - centroids[assignments]).sum()
        <= 0.42 * np.square(features).sum()
    )
    stored_centroids = warehouse.read("segment_centre").orderBy("segment").toPandas()
    assert np.allclose(stored_centroids[segments.FEATURES], centroids)
    assert list(stored_centroids.listing_count) == list(np.bincount(assignments))


@pytest.mark.parametrize("count", [0, 1, 5])
def test_too_few_distinct_listings_share_one_segment(spark, count):
    listings_df = frame(spark, [*map(listing, range(count)), listing(99, price=-1)])
    segmented_df = segments.segment_listings(listings_df).select("id", "segment")
    assert_same_rows(segmented_df, [(listing_id, 0) for listing_id in range(count)])


def test_injected_anomalies_score_high_with_correct_reason(spark, medium_data):
    rows = read_rows(medium_data, "listings")
    # Inject each synthetic anomaly into a copy of the same normal listing.
    homes = (
        row
        for row in rows
        if (row["neighbourhood"], row["room_type"]) == ("Downtown", HOME)
    )
    base_listing = next(row for row in homes if None not in row.values())
    overrides_by_reason = {
        "price": {"price": 3_000_000},
        "location": {"latitude": 77.7, "longitude": math.pi},
        "title": {"name": "spam " * 50_000},
        "reviews": {"number_of_reviews": 0, "reviews_per_month": 900.0},
    }
    injected_rows = [
        base_listing | overrides | {"id": -i}
        for i, overrides in enumerate(overrides_by_reason.values(), 1)
    ]
    listings_df = frame(spark, [*rows, *injected_rows, {"id": 0}])
    scores = (
        anomalies.score(listings_df, anomalies.fit_baseline(listings_df))
        .toPandas()
        .set_index("id")
    )
    assert len(scores) == len(rows) + 5 and scores.notna().all(axis=None)
    for i, reason in enumerate(overrides_by_reason, 1):
        assert scores.main_reason[-i] == reason
        assert scores.anomaly_score[-i] > scores.anomaly_score.quantile(0.9)
