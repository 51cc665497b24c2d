"""Test the streaming jobs with late data, duplicates across batches and publish failures."""

import random
import uuid
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from staylens.plans import incremental, model, views
from staylens.queries import streams
from staylens.schema import INPUT_TABLES
from staylens.sources.tables import read_table, table_path
from staylens.sources.warehouse import Draft
from staylens.streaming import requests
from staylens.streaming.inbox import read_inbox, replay
from staylens.streaming.listings import follow_updates
from staylens.streaming.requests import LABEL_ANSWER_TABLE
from staylens.streaming.sink import run_available_now
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples
from tests.samples import (
    make_arrow_table,
    sample_listings,
    frame,
    listing,
    on_day,
    update,
)


class Inbox:
    def __init__(self, spark, parent: Path, table: str):
        self.folder, self.table = parent / table, table
        self.folder.mkdir()
        self.stream = read_inbox(spark, str(self.folder), table)

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            make_arrow_table(self.table, rows),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


def run_with_publish_failure(writer, after: bool) -> None:
    """Run a micro-batch that fails just before or just after its tables are published."""
    original_publish = Draft.publish

    def fail_on_publish(draft, **metadata):
        if after:
            original_publish(draft, **metadata)
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", fail_on_publish)
        run_available_now(writer)


def test_views_handle_moves_deletes_and_late_data_across_batches(
    spark, tmp_path, warehouse
):
    price_view = views.AveragePriceView("means", ["neighbourhood"])
    grid_view = views.PriceGridView()
    popularity_view = views.TopPopularView(k=1)
    store = incremental.LiveListings(
        warehouse, [price_view, grid_view, popularity_view]
    )
    south = {"neighbourhood_group": "South", "neighbourhood": "Dune", "latitude": 0.0}
    initial_listings = [
        listing(1, price=100, number_of_reviews=95),
        listing(2, price=200, number_of_reviews=45),
        listing(3, price=50, number_of_reviews=0, **south),
        listing(4, price=None, number_of_reviews=20),
    ]
    inbox = Inbox(spark, tmp_path, "listing_updates")
    writer = follow_updates(inbox.stream, store, frame(spark, initial_listings))

    def run_and_assert_views(expected_prices, expected_cells, expected_ranking):
        run_available_now(writer)
        release = warehouse.current()
        assert_same_rows(price_view.read(release), expected_prices)
        assert_same_rows(grid_view.read(release).drop("lon_idx"), expected_cells)
        assert_same_rows(
            popularity_view.read(release).select("id", "scaled_popularity_score"),
            expected_ranking,
        )

    delete_event = update(2, 10, 1, removed=True)
    inbox.deliver(
        delete_event, update(3, 10, 3, price=60, number_of_reviews=20, latitude=40.7129)
    )
    run_and_assert_views([("Alder", 3, 130)], [(5816, 130, 2)], [(2, 10)])

    stale_update = update(9, 5, 1, price=999)
    tied_lower_id_update = update(1, 10, 3, **south)
    inbox.deliver(
        delete_event,
        stale_update,
        tied_lower_id_update,
        update(4, 11, 77, removed=True),
    )
    run_and_assert_views([("Alder", 3, 130)], [(5816, 130, 2)], [(2, 10)])

    inbox.deliver(update(5, 12, 1, price=10, number_of_reviews=70, **south))
    run_and_assert_views(
        [("Alder", 3, 130), ("Dune", 1, 10)],
        [(5816, 130, 2), (0, 10, 1)],
        [(2, 5.5), (1, 10)],
    )


def test_top_popular_view_recomputes_when_reserve_is_exhausted(spark, warehouse):
    rng = random.Random(5)

    def generate_attributes() -> dict:
        group = rng.choice("AB")
        reviews = rng.randrange(9)
        return {"neighbourhood_group": group, "number_of_reviews": reviews}

    def get_ranked_ids() -> list[int]:
        return sorted(state, key=lambda key: (-state[key]["number_of_reviews"], key))

    state = {key: generate_attributes() for key in range(40)}
    popularity_view = views.TopPopularView(k=2, reserve=1)
    store = incremental.LiveListings(warehouse, [popularity_view], columns=[])
    store.create(
        frame(spark, [listing(key, **values) for key, values in state.items()])
    )
    for day, deletes_per_end in enumerate([1, 6, 4]):
        deleted_ids = (
            get_ranked_ids()[:deletes_per_end] + get_ranked_ids()[-deletes_per_end:]
        )
        upserts = {
            key: generate_attributes()
            for key in rng.sample(range(45), 4)
            if key not in deleted_ids
        }
        updates = [update(key, day, key, removed=True) for key in deleted_ids]
        updates += [update(key, day, key, **values) for key, values in upserts.items()]
        release = store.merge(frame(spark, updates, "listing_updates"))

        state = {
            key: values
            for key, values in (state | upserts).items()
            if key not in deleted_ids
        }
        reviews = {key: values["number_of_reviews"] for key, values in state.items()}
        min_reviews, max_reviews = min(reviews.values()), max(reviews.values())
        expected = []
        for group in "AB":
            ranked_ids = [
                key
                for key in get_ranked_ids()
                if state[key]["neighbourhood_group"] == group
            ]
            expected += [
                (
                    group,
                    rank,
                    key,
                    1 + 9 * (reviews[key] - min_reviews) / (max_reviews - min_reviews),
                )
                for rank, key in enumerate(ranked_ids[:2], 1)
            ]
        assert_same_rows(
            popularity_view.read(release).drop("popularity_score"), expected
        )


def test_model_view_applies_updates_with_stable_surrogate_keys(spark, warehouse):
    view = views.NormalisedModelView()
    store = incremental.LiveListings(warehouse, [view])
    initial_listings = [listing(1), listing(2, host_name="Zoe")]
    initial_listings += [listing(3, host_id=11), listing(4, host_id=12)]
    before = model.Model.read(store.create(frame(spark, initial_listings)))
    changed_fields = {"neighbourhood_group": "East", "host_id": 13, "host_name": None}
    updates = [
        update(1, 1, 1, **changed_fields),
        update(2, 1, 3, removed=True),
        update(3, 1, 4, host_id=12, room_type=None),
    ]
    release = store.merge(frame(spark, updates, "listing_updates"))
    after = model.Model.read(release)
    model.require_keys(release)
    assert_same_rows(
        view.read(release),
        [listing(1, **changed_fields).values(), initial_listings[1].values()],
    )
    assert_same_rows(after.hosts, [(10, "Zoe"), (12, "Ada"), (13, None)])
    assert set(to_tuples(before.dimensions.members())) < set(
        to_tuples(after.dimensions.members())
    )


def test_merge_is_idempotent(spark, warehouse):
    price_view = views.AveragePriceView("means", ["neighbourhood"])
    store = incremental.LiveListings(warehouse, [price_view])
    initial_release = store.create(frame(spark, [listing(1), listing(2)]))
    updates_df = frame(
        spark,
        [update(1, 1, 1, price=300), update(2, 1, 2, removed=True)],
        "listing_updates",
    )
    for _ in range(2):
        release = store.merge(updates_df)
        assert_same_rows(store.listings(release), [listing(1, price=300).values()])
        assert_same_rows(price_view.read(release), [("Alder", 1, 300)])
    assert_same_rows(price_view.read(initial_release), [("Alder", 2, 100)])


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
def test_requests_are_answered_exactly_once_despite_failure(
    spark, tmp_path, warehouse, after
):
    inbox = Inbox(spark, tmp_path, "price_requests")
    writer = requests.answer_by_label(
        inbox.stream, frame(spark, sample_listings()), warehouse
    )
    first_request = {"request_id": 5, "neighbourhood": "Birch"}
    inbox.deliver(first_request, first_request)
    run_with_publish_failure(writer, after)
    assert warehouse.read(LABEL_ANSWER_TABLE).count() == int(after)
    inbox.deliver(first_request, {"request_id": 2, "neighbourhood": "Nowhere"})
    run_available_now(writer)
    assert_same_rows(
        warehouse.read(LABEL_ANSWER_TABLE), [(5, 2, 80, True), (2, 0, None, False)]
    )


def test_new_checkpoint_does_not_skip_batches(spark, tmp_path, warehouse):
    inbox = Inbox(spark, tmp_path, "price_requests")
    writer = requests.answer_by_label(
        inbox.stream, frame(spark, sample_listings()), warehouse
    )
    for request_id in (1, 2):
        inbox.deliver({"request_id": request_id})
        run_available_now(
            writer.option(
                "checkpointLocation", str(tmp_path / f"checkpoint-{request_id}")
            )
        )
    assert_same_rows(
        warehouse.read(LABEL_ANSWER_TABLE), [(1, 8, 230, True), (2, 8, 230, True)]
    )


def test_hourly_counts_include_late_requests_and_ignore_duplicates(
    spark, tmp_path, warehouse
):
    label_inbox, point_inbox = (
        Inbox(spark, tmp_path, name) for name in ("price_requests", "point_requests")
    )
    writer = requests.count_traffic(label_inbox.stream, point_inbox.stream, warehouse)
    first_request = {
        "request_id": 1,
        "requested_at": on_day(0),
        "neighbourhood": " ",
        "room_type": "",
    }
    label_inbox.deliver(
        first_request, {"request_id": 2, "requested_at": on_day(300)}, {"request_id": 3}
    )
    run_with_publish_failure(writer, after=True)
    label_inbox.deliver(
        first_request, {**first_request, "request_id": 4, "requested_at": on_day(0.04)}
    )
    point_inbox.deliver({"probe_id": 1, "requested_at": on_day(1 / 24)})
    run_available_now(writer)
    counts = [(0, "neighbourhood", 2), (1 / 24, "point", 1), (300, "neither", 1)]
    expected = [(int(on_day(day).timestamp()) * 10**6, *rest) for day, *rest in counts]
    assert_same_rows(warehouse.read(requests.TRAFFIC_TABLE), expected)


def test_multi_file_logs_are_streamed_in_place(spark, odd_data, tmp_path, warehouse):
    data_dir = str(tmp_path / "tables")
    for name in INPUT_TABLES:
        read_table(spark, odd_data, name).repartition(3).write.parquet(
            table_path(data_dir, name)
        )
    for _ in range(2):
        counts_df = streams.stream_lookup_windows(spark, data_dir, warehouse.path)
        assert_matches_sql(counts_df, streams.STREAM_LOOKUP_WINDOWS_SQL, data_dir)
        # Four releases: the empty table and three batches. The second run finds no new data.
        assert warehouse.current().number == 4


def test_replay_preserves_log_order_and_resumes_with_new_files(spark, tmp_path):
    log_dir = tmp_path / "price_requests.parquet"
    batches = []
    log_dir.mkdir()

    def build_writer(stream):
        writer = stream.writeStream.option(
            "checkpointLocation", str(tmp_path / "checkpoint")
        )
        return writer.foreachBatch(
            lambda batch_df, _: batches.append([row[0] for row in batch_df.collect()])
        )

    for name, ids in {"first": range(9), "second": [9], "third": [10]}.items():
        table = make_arrow_table(
            "price_requests", [{"request_id": request_id} for request_id in ids]
        )
        pq.write_table(table, log_dir / f"{name}.parquet")
        replay(
            spark,
            str(tmp_path),
            ["price_requests"],
            build_writer,
            str(tmp_path / "destination"),
        )
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8], [9], [10]]
