"""Test that lookups and small batches prune their scans, using Spark's input record metrics."""

from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from staylens.plans import etl, layout, lookups, nearby, views
from staylens.plans.incremental import LiveListings
from staylens.plans.model import Model
from staylens.schema import LISTING_TYPES
from staylens.sources.warehouse import Warehouse
from staylens.streaming import requests
from staylens.streaming.inbox import read_inbox
from staylens.streaming.sink import run_available_now
from tests.compare import assert_same_rows
from tests.samples import frame, update

ROW_COUNT = 200_000


@pytest.fixture(scope="module")
def session(spark):
    """Return a session that writes a table of `ROW_COUNT` rows as 20 files."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", ROW_COUNT // 20)
    return session


@pytest.fixture(scope="module")
def listings(session):
    """Return synthetic listings in 1,000 neighbourhoods, not clustered by id or location."""
    expressions = {
        "id": f"id * 7919 % {ROW_COUNT}",
        "host_id": "id",
        "neighbourhood_group": "id % 10",
        "neighbourhood": "id % 1000",
        "room_type": "id DIV 1000 % 2",
        "latitude": "id % 1000 / 20",
        "longitude": "id DIV 1000 / 1e5",
        "price": "id % 1000",
        "number_of_reviews": "id % 77",
    }
    columns = (
        f"{dtype}({expressions.get(name, 'NULL')}) AS {name}"
        for name, dtype in LISTING_TYPES.items()
    )
    return session.range(ROW_COUNT).selectExpr(*columns)


@contextmanager
def reading_at_most(session, share: float):
    jvm_context = session.sparkContext._jsc.sc()

    def get_next_job_id() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.dagScheduler().numTotalJobs()

    first_job_id = get_next_job_id()
    yield
    jobs = map(
        session.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, get_next_job_id()),
    )
    stage_ids = {stage_id for job in jobs if job for stage_id in job.stageIds}
    rows_read = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )
    assert 0 < rows_read <= share * ROW_COUNT


def test_lookups_on_batch_release_stay_within_scan_limits(session, listings, tmp_path):
    release = etl.reload(listings, Warehouse(session, str(tmp_path)))
    with reading_at_most(session, 0.25):
        assert_same_rows(
            lookups.lookup_average_price(Model.read(release), "437"), [(437,)]
        )
    with reading_at_most(session, 0.6):
        assert_same_rows(
            lookups.lookup_average_price(Model.read(release), None, "1"), [(499.5,)]
        )
    with reading_at_most(session, 0.11):
        nearby_df = nearby.lookup_average_price_near(
            layout.read_facts_by_location(release), 437 / 20, 0
        )
        assert_same_rows(nearby_df, [(437, 200)])
    with reading_at_most(session, 1.01):
        filters = {
            "both": ("437", "1"),
            "unknown": ("Nowhere", None),
            "neither": (None, ""),
        }
        prices_df = lookups.lookup_average_prices(Model.read(release), filters)
        assert_same_rows(prices_df, [("both", 437), ("neither", 499.5)])


def test_small_merge_avoids_full_scan_and_rewrite(session, listings, tmp_path):
    price_view = views.AveragePriceView("means", ["neighbourhood"])
    popularity_view = views.TopPopularView()
    store = LiveListings(
        Warehouse(session, str(tmp_path)),
        [price_view, popularity_view, views.PriceGridView()],
        [],
    )
    before = store.create(listings)
    with reading_at_most(session, 0.3):
        after = store.merge(
            frame(
                session, [update(1, 1, 7919), update(2, 1, 10**15)], "listing_updates"
            )
        )
    changed_df = price_view.read(after).where("listing_count != 200")
    assert_same_rows(changed_df, [("1", 199, 1), ("Alder", 2, 100)])
    assert popularity_view.read(after).count() == 32
    assert all(
        after.tables[name].folder == before.tables[name].folder
        for name in before.tables
    )


def test_small_batch_of_location_lookups_avoids_full_scan(session, listings, tmp_path):
    probes = [{"probe_id": n, "latitude": n / 20, "longitude": 0.0} for n in (3, 990)]
    frame(session, probes, "point_requests").write.parquet(str(tmp_path / "inbox"))
    warehouse = Warehouse(session, str(tmp_path / "answers"))
    stream = read_inbox(session, str(tmp_path / "inbox"), "point_requests")
    writer = requests.answer_by_location(stream, listings, warehouse)
    with reading_at_most(session, 0.15):
        run_available_now(writer)
    responses_df = warehouse.read(requests.POINT_ANSWER_TABLE).where(F.col("found"))
    assert_same_rows(responses_df.drop("found"), [(3, 200, 3), (990, 200, 990)])
