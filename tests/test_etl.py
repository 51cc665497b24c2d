"""End-to-end tests for the batch job: results, reloading, resuming and the CLI."""

from contextlib import suppress

import numpy as np
import pytest

from staylens import cli
from staylens.plans import etl, reports
from staylens.plans.layout import FACTS_BY_LOCATION_TABLE
from staylens.plans.model import MODEL_TABLES, IntegrityError, Model
from staylens.queries import maps, steps
from staylens.queries import model as model_queries
from staylens.queries import reports as report_queries
from staylens.sources.warehouse import Warehouse
from tests import plain_exports, samples
from tests.compare import assert_same_rows
from tests.samples import sample_listings, to_csv, frame, listing, zipped

TABLE_STATEMENTS = {
    "raw_listing": "SELECT * FROM listings",
    "dim_host": model_queries.DIM_HOST_SQL,
    "dim_neighbourhood_group": steps.DIM_NEIGHBOURHOOD_GROUP_SQL,
    "dim_neighbourhood": steps.DIM_NEIGHBOURHOOD_SQL,
    "dim_room_type": steps.DIM_ROOM_TYPE_SQL,
    "fact_listing": model_queries.NORMALISE_MODEL_SQL,
    "avg_price": report_queries.AVG_PRICE_BY_NEIGHBOURHOOD_SQL,
    "avg_price_group": report_queries.AVG_PRICE_BY_GROUP_SQL,
    "top_listings": report_queries.TOP_PRICED_LISTINGS_SQL,
    "pop_listings": report_queries.TOP_POPULAR_LISTINGS_SQL,
    "price_grid": maps.PRICE_GRID_INTENSITY_SQL,
}


class FailingReportDraft(Warehouse):
    def write_files(self, name, df, path):
        super().write_files(
            name, df.limit(1) if name in etl.REPORT_TABLES else df, path
        )
        if name in etl.REPORT_TABLES:
            raise InterruptedError(name)


@pytest.fixture(scope="module")
def loaded(odd_data, tmp_path_factory) -> str:
    """Write input tables with listings parsed from the archives by the reference reader."""
    records, host_names = {}, {}
    archives = samples.read_rows(odd_data, "listing_archives")
    for row in sorted(archives, key=lambda archive: archive["archive_id"]):
        result = plain_exports.read_archive(row["zip_bytes"])
        for record in result.valid if result.status == "ok" else []:
            records[record["id"]], host_names[record["host_id"]] = (
                record,
                record["host_name"],
            )
    listings = [
        {**record, "host_name": host_names[record["host_id"]]}
        for record in records.values()
    ]
    logs = {
        name: samples.read_rows(odd_data, name)
        for name in ("price_requests", "point_requests")
    }
    return samples.write_tables(
        tmp_path_factory.mktemp("loaded"), {"listings": listings, **logs}
    )


def test_rerun_with_same_name_restarts_after_integrity_error(spark, warehouse):
    with pytest.raises(IntegrityError):
        etl.reload(frame(spark, [listing(1), listing(1)]), warehouse, "night")
    assert not warehouse.current().tables
    release = etl.reload(
        frame(spark, [listing(1), listing(2, price=200)]), warehouse, "night"
    )
    assert_same_rows(reports.AVG_PRICE.read(release), [("Alder", 150)])


def test_reload_overwrites_previous_run(spark, warehouse):
    etl.reload(frame(spark, sample_listings()), warehouse)
    warehouse.publish_table("by_hand", spark.range(1))
    release = etl.reload(
        frame(spark, [listing(9, neighbourhood="Elm", price=70)]), warehouse
    )
    assert_same_rows(reports.AVG_PRICE.read(release), [("Elm", 70)])
    counts_df = etl.summarise_tables(release, list(release.tables)).select(
        "table_name", "row_count"
    )
    names = [*etl.RESULT_TABLES, FACTS_BY_LOCATION_TABLE, "by_hand"]
    assert_same_rows(counts_df, [(name, 1) for name in names])


def test_resumed_run_reuses_completed_tables_and_ignores_partial_writes(
    spark, warehouse
):
    with suppress(InterruptedError):
        etl.remodel(
            frame(spark, sample_listings()),
            FailingReportDraft(spark, warehouse.path),
            "night",
        )
    assert not warehouse.current().tables

    # The input is empty, so the retry can only succeed by reusing the first attempt's output.
    release = etl.remodel(frame(spark, []), warehouse, "night")
    attempts = {name: table.attempt for name, table in release.tables.items()}
    assert attempts == dict.fromkeys(MODEL_TABLES, 1) | dict.fromkeys(
        etl.REPORT_TABLES, 2
    )
    assert warehouse.read("avg_price").count() == 4

    newer_release = warehouse.publish_tables({"newer": spark.range(1)})
    assert etl.remodel(frame(spark, []), warehouse, "night").tables == release.tables
    assert warehouse.current().number == newer_release.number


def test_cli_runs_job_and_queries_results(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    source = tmp_path / "in"
    destination = str(tmp_path / "out")
    source.mkdir()
    (source / "export-a.zip").write_bytes(zipped(to_csv(sample_listings())))
    (source / "export-b.zip").write_bytes(zipped(to_csv([listing(3, price=400)])))

    def run_cli(*args: str) -> str:
        cli.main(args)
        return capsys.readouterr().out

    assert "pop_listings" in run_cli("run", str(source), destination)
    assert "300.0" in run_cli("price", destination, "--neighbourhood", "Alder")
    assert "80.0" in run_cli("price-near", destination, "40.7", "-73.95")
    assert "1000" in run_cli(
        "sql", destination, "SELECT max(price) FROM {fact_listing}"
    )
    assert "price_grid_pyramid" in run_cli("list")
    data_dir = samples.write_tables(source, {"listings": sample_listings()})
    run_cli("query", "avg_global", data_dir, "--output", str(tmp_path / "mean"))
    assert_same_rows(spark.read.parquet(str(tmp_path / "mean")), [(230,)])


def test_cli_follow_applies_change_feed(spark, tmp_path, monkeypatch, warehouse):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    feed_dir = tmp_path / "inbox"
    snapshot_dir = tmp_path / "start"
    frame(spark, sample_listings()).write.parquet(str(snapshot_dir))
    feed = [samples.update(1, 1, 3, price=400), samples.update(2, 1, 8, removed=True)]
    frame(spark, feed, "listing_updates").write.parquet(str(feed_dir / "monday"))
    cli.main(["follow", str(feed_dir), warehouse.path, "--start", str(snapshot_dir)])
    expected = [("Alder", 300), ("Birch", 80), ("Cedar", 540)]
    assert_same_rows(
        warehouse.read("avg_price").select("neighbourhood", "average_price"), expected
    )
    assert_same_rows(reports.AVG_PRICE.rows(Model.read(warehouse.current())), expected)
