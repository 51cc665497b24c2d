"""Test that jobs sharing a destination cause no mislabelled listings, stale prices or lost tables."""

import csv

from staylens import cli
from staylens.plans import etl
from staylens.plans.dimensions import Dimensions
from staylens.plans.model import Model, require_keys
from staylens.queries import learning, maps, model, reports, streams
from staylens.queries import sql_fragments as sql
from tests.compare import assert_matches_sql, assert_same_rows, to_tuples, run_sql
from tests.samples import sample_listings, frame, listing, update, write_tables


def test_interleaved_batch_ml_and_streaming_jobs_stay_consistent(
    spark, tmp_path_factory, warehouse, monkeypatch
):
    def write_inputs(listings, *updates) -> str:
        tables = {"listings": listings, "listing_updates": updates}
        return write_tables(tmp_path_factory.mktemp("input"), tables)

    def assert_listings(expected):
        release = warehouse.current()
        for df in (Model.read(release).listings(), release.read("raw_listing")):
            assert_same_rows(df, [row.values() for row in expected])

    initial_release = etl.reload(frame(spark, sample_listings()), warehouse)
    new_listings = [
        *sample_listings()[1:],
        listing(9, neighbourhood="Acacia", price=40),
    ]
    model.label_dimensions(spark, write_inputs(new_listings), warehouse.path)
    learning.neighbourhood_from_coordinates(
        spark, write_inputs(new_listings), warehouse.path
    )
    assert_listings(sample_listings())
    assert warehouse.read("dim_neighbourhood").count() == 5
    assert warehouse.current().tables.keys() > initial_release.tables.keys()

    avg_prices = {"Acacia": 40, "Alder": 150, "Birch": 80, "Cedar": 540, "Dune": 0}
    report_df = reports.avg_price_by_neighbourhood(
        spark, write_inputs(new_listings), warehouse.path
    )
    assert_same_rows(report_df, avg_prices.items())
    assert_listings(new_listings)
    assert "avg_price_group" not in warehouse.current().tables
    from_warehouse_df = reports.avg_price_by_group(spark, None, warehouse.path)
    assert_same_rows(from_warehouse_df, [("North", 100), ("South", 360)])

    updates = [
        update(1, 1, 9, neighbourhood="Acacia", price=44),
        update(2, 1, 8, removed=True),
    ]
    streamed_df = streams.stream_avg_price(
        spark, write_inputs(new_listings, *updates), warehouse.path
    )
    assert streamed_df.where("neighbourhood = 'Acacia'").first().average_price == 44
    inbox = tmp_path_factory.mktemp("inbox")
    frame(spark, updates, "listing_updates").write.parquet(str(inbox / "monday"))
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    cli.main(["follow", str(inbox), warehouse.path])
    assert_listings([*new_listings[:-2], new_listings[-1] | {"price": 44}])
    assert_same_rows(
        warehouse.read("avg_price"), list((avg_prices | {"Acacia": 44}).items())[:-1]
    )
    assert warehouse.current().tables.keys() > {
        *etl.RESULT_TABLES,
        "area_prediction",
        "live_avg_price",
    }


def test_change_feed_maintains_all_batch_tables(spark, odd_data, tmp_path, warehouse):
    warehouse.publish_table("by_hand", spark.range(1))
    totals = streams.etl_follow_changes(spark, odd_data, warehouse.path).toArrow()
    release = warehouse.current()
    updated_listings = run_sql(f"SELECT * FROM {sql.UPDATED}", odd_data).to_pylist()
    updated_dir = write_tables(tmp_path, {"listings": updated_listings})
    statements = {
        "raw_listing": "SELECT * FROM listings",
        "dim_host": f"SELECT host_id, host_name FROM ({model.DIM_HOST_SQL})",
        "avg_price": reports.AVG_PRICE_BY_NEIGHBOURHOOD_SQL,
        "avg_price_group": reports.AVG_PRICE_BY_GROUP_SQL,
        "top_listings": reports.TOP_PRICED_LISTINGS_SQL,
        "pop_listings": reports.TOP_POPULAR_LISTINGS_SQL,
        "price_grid": maps.PRICE_GRID_INTENSITY_SQL,
    }
    for name, statement in statements.items():
        expected = run_sql(statement, updated_dir)
        assert_same_rows(
            release.read(name).select(expected.column_names), to_tuples(expected)
        )
        assert release.read(name).dtypes == warehouse.release(2).read(name).dtypes
        assert (name, len(expected)) in to_tuples(totals.select([0, 1]))
    assert_matches_sql(
        Model.read(release).listings(), model.DENORMALISED_LISTINGS_SQL, updated_dir
    )
    members_df = Dimensions.read(release).members()
    all_labels_sql = f"SELECT dimension, label FROM ({model.DIMENSION_KEYS_EXTEND_SQL})"
    assert_matches_sql(
        members_df.select("dimension", "label"), all_labels_sql, odd_data
    )
    assert set(to_tuples(Dimensions.read(warehouse.release(2)).members())) < set(
        to_tuples(members_df)
    )
    require_keys(release)
    # Six releases: manual table, batch run, stream setup and three batches. A restart adds none.
    assert_same_rows(
        streams.etl_follow_changes(spark, odd_data, warehouse.path), to_tuples(totals)
    )
    assert (
        warehouse.current().number == 6
        and len(totals) == 11
        and "by_hand" in release.tables
    )


def test_report_bundle_overwrites_previous_bundle(spark, tmp_path, warehouse):
    for listings in (sample_listings(), [listing(9, neighbourhood="Elm", price=70)]):
        data_dir = write_tables(tmp_path, {"listings": listings})
        bundle_df = reports.report_bundle_publish(spark, data_dir, warehouse.path)
    expected = [
        ("avg_price", 1, "Elm", None, None, 70),
        ("avg_price_group", 1, "North", None, None, 70),
        ("top_listings", 1, "North", "Entire home/apt", 9, 70),
        ("pop_listings", 1, "North", None, 9, 10),
    ]
    assert_same_rows(bundle_df, expected)
