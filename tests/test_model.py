"""Test the model, reports, grid and lookups on eight listings against hand-computed values."""

import pytest

from staylens.plans import grid, layout, lookups, matrix, nearby, reports
from staylens.plans import model as modelling
from staylens.plans.dimensions import Dimensions
from staylens.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, to_tuples
from tests.samples import HOME, PRIVATE, sample_listings, frame, listing


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory) -> modelling.Model:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("model")))
    release = modelling.publish_model(
        frame(spark, sample_listings()), warehouse, strict=True
    )
    return modelling.Model.read(release)


def test_average_prices_weight_listings_equally_and_sort_ascending(model):
    by_neighbourhood = [("Dune", 0), ("Birch", 80), ("Alder", 200), ("Cedar", 540)]
    assert_same_rows(reports.AVG_PRICE.rows(model), by_neighbourhood, ordered=True)
    by_group = [("North", 152), ("South", 360)]
    assert_same_rows(reports.AVG_PRICE_GROUP.rows(model), by_group, ordered=True)


def test_price_ties_are_broken_by_lowest_id(model):
    ids_df = reports.TOP_LISTINGS.rows(model).select("id")
    assert_same_rows(ids_df, zip([1, 2, 3, 5, 6, 7, 8]), ordered=True)


def test_popularity_is_scaled_over_all_groups(model):
    scores_df = reports.POP_LISTINGS.rows(model).select("id", "scaled_popularity_score")
    expected = [(1, 6.4), (2, 6.4), (4, 2.35), (6, 10), (7, 1.675), (8, 1)]
    assert_same_rows(scores_df, expected, ordered=True)


def test_grid_deduplicates_locations_and_bins_boundaries_exactly(model):
    cells_df = grid.with_intensity(grid.price_grid(model.facts))
    expected = [
        *((5786, -10536, 100), (5787, -10535, 60), (5800, -10586, 0)),
        *((5812, -10565, 1000), (5815, -10565, 80), (5816, -10573, 175)),
    ]
    assert_same_rows(cells_df.select(*grid.CELL_COLUMNS, "price"), expected)
    assert_same_rows(cells_df.select("low", "high").distinct(), [(7.5, 896.875)])


def test_wide_matrix_band_is_split_across_records(model, warehouse):
    cells_df = grid.price_grid(model.facts, grid.CellSize(latitude=90.0))
    release = matrix.publish_matrix(cells_df, warehouse, columns_per_record=2)
    assert release.read(matrix.BAND_TABLE).count() == 3
    positions_df = matrix.read_matrix_entries(release).select(
        "row_no", "column_no", "matrix_columns"
    )
    assert_same_rows(positions_df, [(1, column, 5) for column in range(1, 6)])


@pytest.mark.parametrize(
    "neighbourhood, room_type, expected",
    [
        (None, "", [230]),
        ("Birch", None, [80]),
        ("", HOME, [340]),
        ("Birch", HOME, [100]),
        ("Dune", None, [0]),
        ("Dune", PRIVATE, []),
        ("birch", None, []),
        ("Birch' OR 'a' = 'a", None, []),
    ],
)
def test_lookup_by_label(model, neighbourhood, room_type, expected):
    assert_same_rows(
        lookups.lookup_average_price(model, neighbourhood, room_type), zip(expected)
    )


@pytest.mark.parametrize(
    "point, expected",
    [
        ((40.7128, -74.006), (200, 3)),
        ((40.7, -73.95), (80, 1)),
        ((40.6, -74.1), (0, 1)),
        ((0.0, 0.0), (None, 0)),
        ((float("nan"), -74.006), (None, 0)),
    ],
)
def test_lookup_by_location(model, point, expected):
    assert_same_rows(nearby.lookup_average_price_near(model.facts, *point), [expected])


def test_detects_primary_and_foreign_key_violations(model):
    tables = model.tables()
    assert modelling.find_key_violations(tables).isEmpty()
    tables["fact_listing"] = model.facts.union(model.facts.where("id = 3"))
    tables["dim_host"] = model.hosts.selectExpr("nullif(host_id, 13) AS host_id")
    tables["dim_room_type"] = tables["dim_room_type"].where("room_type_id != 2")
    tables["dim_neighbourhood"] = tables["dim_neighbourhood"].where(
        "neighbourhood_id != 4"
    )
    tables["dim_neighbourhood_group"] = model.dimensions.groups.where(
        "neighbourhood_group_id != 1"
    )
    expected = [
        ("primary key of fact_listing", 3),
        ("primary key of dim_host", None),
        ("foreign key to dim_host", 13),
        ("foreign key to dim_room_type", 2),
        ("foreign key to dim_neighbourhood", 4),
        ("foreign key to dim_neighbourhood_group", 1),
    ]
    assert_same_rows(modelling.find_key_violations(tables), expected)


def test_rejected_model_preserves_previous_release(spark, warehouse):
    modelling.publish_model(frame(spark, [listing(1)]), warehouse, strict=True)
    bad_hosts = [listing(1), listing(2, host_name=None), listing(3, host_id=None)]
    with pytest.raises(modelling.HostKeyError) as exc_info:
        modelling.publish_model(frame(spark, bad_hosts), warehouse, strict=True)
    assert (exc_info.value.null_host_rows, exc_info.value.conflicting_hosts) == (1, 1)
    violations_df = modelling.get_rejection_warehouse(warehouse).read(
        modelling.HOST_VIOLATION_TABLE
    )
    assert_same_rows(violations_df, [(10, 2, 2), (None, 1, 1)])
    with pytest.raises(modelling.IntegrityError, match="primary key of fact_listing"):
        modelling.publish_model(frame(spark, [listing(2), listing(2)]), warehouse)
    assert_same_rows(warehouse.read(modelling.FACT_TABLE).select("id"), [(1,)])


def test_extend_dimensions_preserves_surrogate_keys_and_is_idempotent(spread, tmp_path):
    warehouse = Warehouse(spread, str(tmp_path))
    initial_release = warehouse.publish_tables(
        Dimensions.of(frame(spread, sample_listings())).tables()
    )
    new_listings_df = frame(
        spread, [listing(9, neighbourhood_group="East", room_type=None)]
    )
    new_members = [
        ("neighbourhood_group", 3, "East", None),
        ("neighbourhood", 5, "Alder", 3),
        ("room_type", 4, None, None),
    ]
    expected = to_tuples(Dimensions.read(initial_release).members()) + new_members
    for _ in range(2):
        release = modelling.extend_dimensions(new_listings_df, warehouse)
        assert_same_rows(Dimensions.read(release).members(), expected)


def test_clustered_files_cover_separate_key_ranges(spread, tmp_path):
    listings = [
        listing(n, host_id=n * 7 % 50 if n % 3 else 1, neighbourhood=f"Area {n % 20}")
        for n in range(600)
    ]
    release = layout.publish_clustered(
        frame(spread, listings), Warehouse(spread, str(tmp_path))
    )
    cluster_keys = {
        modelling.FACT_TABLE: "neighbourhood_id",
        layout.FACTS_BY_HOST_TABLE: "host_id",
    }
    for table, key in cluster_keys.items():
        file_stats = release.sql(
            f"SELECT min({key}), max({key}), count(*) FROM {{{table}}} GROUP BY input_file_name()"
        )
        file_stats = sorted(file_stats.collect())
        assert all(prev[1] <= curr[0] for prev, curr in zip(file_stats, file_stats[1:]))
        assert (
            sum(row[2] for row in file_stats) == 600
            and max(row[2] for row in file_stats) < 200
        )
    expected = [(row["id"],) for row in listings if row["host_id"] == 14]
    assert_same_rows(layout.read_host_facts(release, 14).select("id"), expected)
